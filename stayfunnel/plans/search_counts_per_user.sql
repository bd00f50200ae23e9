-- Distinct searches per non-NULL user name.
SELECT user_name, count(DISTINCT search_id) AS num_searches
FROM search_log WHERE user_name IS NOT NULL GROUP BY user_name
