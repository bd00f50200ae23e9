-- Distinct non-NULL traveler names kept with chance 1%, by a hash of seed 5043 and the name.
SELECT DISTINCT user_name FROM travelers
WHERE user_name IS NOT NULL
  AND CAST(('0x' || substr(md5('5043:sample:' || user_name), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
