WITH b AS (SELECT DISTINCT booking_id, user_name, ts FROM booking_log WHERE ts IS NOT NULL AND user_name IS NOT NULL),
instants AS (SELECT user_name, ts, sum(count(*)) OVER (PARTITION BY user_name ORDER BY ts)::BIGINT AS n FROM b GROUP BY user_name, ts),
tiers AS (SELECT *, CASE WHEN n >= 5 THEN 'Gold' WHEN n IN (3, 4) THEN 'Silver' WHEN n = 1 THEN 'Bronze' ELSE 'New' END AS tier FROM instants),
starts AS (SELECT *, lag(tier) OVER (PARTITION BY user_name ORDER BY ts) AS before FROM tiers),
periods AS (SELECT user_name, ts AS valid_from, lead(ts) OVER (PARTITION BY user_name ORDER BY ts) AS valid_to, tier AS loyalty_bucket
            FROM starts WHERE tier IS DISTINCT FROM before)
SELECT p.user_name, valid_from, valid_to, loyalty_bucket, count(*) AS num_txn
FROM periods p JOIN b ON b.user_name = p.user_name AND (valid_to IS NULL OR b.ts < valid_to) GROUP BY ALL
