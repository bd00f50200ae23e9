-- Searches and booked searches per city id and hour window of search time.
SELECT city_id, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS searches, sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked
FROM (SELECT DISTINCT search_id, city_id, ts, bounced_at FROM search_log
      WHERE ts IS NOT NULL AND city_id IS NOT NULL) s
GROUP BY 1, 2, 3
