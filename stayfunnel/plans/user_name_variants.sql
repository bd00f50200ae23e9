-- Normalised user names with several stored spellings.
WITH names AS (
    SELECT user_name FROM search_log WHERE user_name IS NOT NULL
    UNION SELECT user_name FROM booking_log WHERE user_name IS NOT NULL
), n AS (
    SELECT lower(regexp_replace(user_name, '^\s+|\s+$', '', 'g')) AS normalised_name, user_name FROM names
), g AS (
    SELECT normalised_name, list_sort(list(user_name)) AS spellings FROM n
    GROUP BY normalised_name HAVING count(*) >= 2
)
SELECT g.normalised_name, g.spellings,
       (SELECT count(DISTINCT search_id) FROM search_log s WHERE list_contains(g.spellings, s.user_name)) AS searches,
       (SELECT count(DISTINCT booking_id) FROM booking_log b WHERE list_contains(g.spellings, b.user_name)) AS bookings
FROM g
