-- Searches whose trip is impossible.
WITH s AS (SELECT DISTINCT search_id, ts, check_in, check_out, num_rooms, num_people FROM search_log),
f AS (
    SELECT search_id,
           coalesce(check_in < CAST(ts AS DATE), false) AS past_check_in,
           coalesce(check_out < check_in, false) AS reversed_stay,
           coalesce(num_rooms > num_people, false) AS too_many_rooms
    FROM s
)
SELECT * FROM f WHERE past_check_in OR reversed_stay OR too_many_rooms
