-- Booked flag, flavor and check-in blanked at 10% by a hash of seed 5043, column, search id and number of the copy; check-out follows check-in.
WITH d AS (
    SELECT *,
           CAST(('0x' || substr(md5('5043:null:bounced_at:' || row_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_b,
           CAST(('0x' || substr(md5('5043:null:flavor:' || row_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_f,
           CAST(('0x' || substr(md5('5043:null:check_in:' || row_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_c
    FROM (SELECT *, search_id || CASE WHEN copy > 1 THEN '#' || copy ELSE '' END AS row_id
          FROM (SELECT *, row_number() OVER (PARTITION BY search_id) AS copy FROM search_log))
)
SELECT search_id, CASE WHEN u_b >= 0.1 THEN bounced_at END AS bounced_at, user_name, ts, device_id,
       CASE WHEN u_f >= 0.1 THEN flavor END AS flavor,
       CASE WHEN u_c >= 0.1 THEN check_in END AS check_in, num_people, city_name, city_id, num_rooms,
       CASE WHEN u_c >= 0.1 AND check_in IS NOT NULL THEN check_out END AS check_out, logged_at
FROM d
