-- Per arrival day: searches, late ones (over 1 hour), ones without time, largest delay in seconds.
SELECT CAST(logged_at AS DATE) AS arrival_day, count(*) AS arrivals,
       sum(CASE WHEN ts IS NOT NULL AND logged_at - ts > INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS late,
       sum(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS no_time,
       max(CAST(floor(epoch_us(logged_at - ts) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM search_log) s
GROUP BY 1
