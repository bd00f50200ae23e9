-- Rows, NULLs, blank texts and distinct values per column of each raw table.
SELECT 'city_master' AS table_name, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_name) AS distinct_values FROM city_master
UNION ALL
SELECT 'city_master' AS table_name, 'city_type' AS column_name, count(*) AS rows, count(*) - count(city_type) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_type) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_type) AS distinct_values FROM city_master
UNION ALL
SELECT 'city_master' AS table_name, 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_id) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_id) AS distinct_values FROM city_master
UNION ALL
SELECT 'hotel_map' AS table_name, 'hotel_name' AS column_name, count(*) AS rows, count(*) - count(hotel_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(hotel_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT hotel_name) AS distinct_values FROM hotel_map
UNION ALL
SELECT 'hotel_map' AS table_name, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_name) AS distinct_values FROM hotel_map
UNION ALL
SELECT 'hotel_map' AS table_name, 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_id) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_id) AS distinct_values FROM hotel_map
UNION ALL
SELECT 'hotel_map' AS table_name, 'hotel_uuid' AS column_name, count(*) AS rows, count(*) - count(hotel_uuid) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(hotel_uuid) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT hotel_uuid) AS distinct_values FROM hotel_map
UNION ALL
SELECT 'travelers' AS table_name, 'user_name' AS column_name, count(*) AS rows, count(*) - count(user_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(user_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT user_name) AS distinct_values FROM travelers
UNION ALL
SELECT 'search_log' AS table_name, 'search_id' AS column_name, count(*) AS rows, count(*) - count(search_id) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT search_id) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'bounced_at' AS column_name, count(*) AS rows, count(*) - count(bounced_at) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT bounced_at) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'user_name' AS column_name, count(*) AS rows, count(*) - count(user_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(user_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT user_name) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'ts' AS column_name, count(*) AS rows, count(*) - count(ts) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT ts) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'device_id' AS column_name, count(*) AS rows, count(*) - count(device_id) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT device_id) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'flavor' AS column_name, count(*) AS rows, count(*) - count(flavor) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(flavor) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT flavor) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'check_in' AS column_name, count(*) AS rows, count(*) - count(check_in) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT check_in) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'num_people' AS column_name, count(*) AS rows, count(*) - count(num_people) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT num_people) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_name) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_id) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_id) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'num_rooms' AS column_name, count(*) AS rows, count(*) - count(num_rooms) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT num_rooms) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'check_out' AS column_name, count(*) AS rows, count(*) - count(check_out) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT check_out) AS distinct_values FROM search_log
UNION ALL
SELECT 'search_log' AS table_name, 'logged_at' AS column_name, count(*) AS rows, count(*) - count(logged_at) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT logged_at) AS distinct_values FROM search_log
UNION ALL
SELECT 'booking_log' AS table_name, 'booking_id' AS column_name, count(*) AS rows, count(*) - count(booking_id) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(booking_id) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT booking_id) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'search_id' AS column_name, count(*) AS rows, count(*) - count(search_id) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT search_id) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'user_name' AS column_name, count(*) AS rows, count(*) - count(user_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(user_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT user_name) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'ts' AS column_name, count(*) AS rows, count(*) - count(ts) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT ts) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'check_in' AS column_name, count(*) AS rows, count(*) - count(check_in) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT check_in) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_name) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'hotel_name' AS column_name, count(*) AS rows, count(*) - count(hotel_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(hotel_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT hotel_name) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(city_id) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT city_id) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'check_out' AS column_name, count(*) AS rows, count(*) - count(check_out) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT check_out) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'room_nights' AS column_name, count(*) AS rows, count(*) - count(room_nights) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT room_nights) AS distinct_values FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'booking_amount' AS column_name, count(*) AS rows, count(*) - count(booking_amount) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(booking_amount) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT booking_amount) AS distinct_values FROM booking_log
UNION ALL
SELECT 'upload_lines' AS table_name, 'file_name' AS column_name, count(*) AS rows, count(*) - count(file_name) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(file_name) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT file_name) AS distinct_values FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'line_no' AS column_name, count(*) AS rows, count(*) - count(line_no) AS nulls,
       CAST(coalesce(0, 0) AS BIGINT) AS empty, count(DISTINCT line_no) AS distinct_values FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'line' AS column_name, count(*) AS rows, count(*) - count(line) AS nulls,
       CAST(coalesce(sum(CASE WHEN trim(line) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty, count(DISTINCT line) AS distinct_values FROM upload_lines
