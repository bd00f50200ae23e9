-- Searches and booking rate by ISO weekday and hour.
WITH s AS (SELECT DISTINCT search_id, ts, bounced_at FROM search_log WHERE ts IS NOT NULL)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS searches,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) / count(*) AS rate
FROM s GROUP BY 1, 2
