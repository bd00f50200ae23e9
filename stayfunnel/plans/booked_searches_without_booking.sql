-- Booked searches that no booking names.
SELECT DISTINCT search_id, user_name, ts, city_id FROM search_log s
WHERE bounced_at = 0 AND NOT EXISTS (SELECT 1 FROM booking_log b WHERE b.search_id = s.search_id)
