-- Bookings with no search id or an unknown one.
SELECT DISTINCT booking_id, user_name, ts, city_id,
       CASE WHEN search_id IS NULL THEN 'no_search_id' ELSE 'unknown_search' END AS reason
FROM booking_log b
WHERE search_id IS NULL OR NOT EXISTS (SELECT 1 FROM search_log s WHERE s.search_id = b.search_id)
