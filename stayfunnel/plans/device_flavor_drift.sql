-- Devices seen with more than one normalised app flavor.
WITH s AS (SELECT DISTINCT search_id, device_id, lower(trim(flavor)) AS flavor FROM search_log)
SELECT device_id, list_sort(list_distinct(list(flavor) FILTER (WHERE flavor IS NOT NULL))) AS flavors,
       count(*) AS searches
FROM s GROUP BY device_id HAVING count(DISTINCT flavor) >= 2
