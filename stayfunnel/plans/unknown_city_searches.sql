-- Searched city ids missing from the city master.
WITH s AS (SELECT DISTINCT search_id, city_id, city_name FROM search_log
           WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_master))
SELECT city_id, count(*) AS searches,
       coalesce(list_sort(list_distinct(list(city_name) FILTER (WHERE city_name IS NOT NULL))), []) AS city_names
FROM s GROUP BY city_id
