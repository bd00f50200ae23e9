WITH f AS (SELECT user_name, min(ts)::DATE AS start FROM search_log WHERE user_name IS NOT NULL AND ts < '2026-01-01' GROUP BY ALL),
u AS (SELECT f.user_name, start, (SELECT min(b.ts::DATE) FROM booking_log b
                                  WHERE b.user_name = f.user_name AND b.ts < '2026-01-01' AND b.ts::DATE >= start) - start AS t FROM f),
days AS (SELECT d::INTEGER AS day, (SELECT count(*) FROM u WHERE start + d::INTEGER < '2026-01-01' AND (t IS NULL OR t >= d)) AS at_risk,
                (SELECT count(*) FROM u WHERE t = d) AS booked
         FROM (SELECT DISTINCT t AS d FROM u WHERE t IS NOT NULL))
SELECT day, at_risk, booked, 1 - product(1 - booked / at_risk) OVER (ORDER BY day) AS share_booked FROM days
