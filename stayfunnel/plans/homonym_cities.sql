-- City names shared by several city ids.
SELECT city_name, count(DISTINCT city_id) AS cities,
       list_sort(list_distinct(list(city_id))) AS city_ids,
       coalesce(list_sort(list_distinct(list(city_type) FILTER (WHERE city_type IS NOT NULL))), []) AS types
FROM city_master WHERE city_name IS NOT NULL
GROUP BY city_name HAVING count(DISTINCT city_id) >= 2
