-- Search booking rate and mean stay by guests and rooms.
WITH s AS (SELECT DISTINCT search_id, num_people, num_rooms, bounced_at, check_in, check_out FROM search_log)
SELECT num_people, num_rooms, count(*) AS searches,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) / count(*) AS rate,
       avg(check_out - check_in) AS mean_stay
FROM s GROUP BY num_people, num_rooms
