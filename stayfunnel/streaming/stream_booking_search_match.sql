-- Each booking with device, flavor and arrival time of the search it names.
SELECT DISTINCT b.booking_id, b.search_id, b.user_name, s.device_id, s.flavor, s.logged_at AS search_logged_at
FROM booking_log b JOIN (SELECT DISTINCT search_id, device_id, flavor, logged_at FROM search_log) s
  ON b.search_id = s.search_id
