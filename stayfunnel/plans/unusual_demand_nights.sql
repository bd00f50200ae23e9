WITH b AS (SELECT DISTINCT booking_id, city_id, check_in, check_out FROM booking_log WHERE city_id IS NOT NULL AND check_in < check_out),
taken AS (SELECT city_id, night, count(*) AS stays
          FROM (SELECT city_id, unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY))::DATE AS night FROM b) GROUP BY ALL),
every AS (SELECT city_id, unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night FROM taken GROUP BY city_id),
nights AS (SELECT e.*, coalesce(t.stays, 0) AS stays FROM every e LEFT JOIN taken t USING (city_id, night)),
around AS (SELECT n.city_id, n.night, n.stays, coalesce(o.stays, 0) AS other
           FROM nights n CROSS JOIN (SELECT unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS days)
           LEFT JOIN nights o ON o.city_id = n.city_id AND o.night = n.night + days::INTEGER),
expected AS (SELECT city_id, night, median(other) AS expected FROM around GROUP BY ALL),
spread AS (SELECT city_id, night, any_value(stays) AS stays, expected, median(abs(other - expected)) AS spread
           FROM around JOIN expected USING (city_id, night) GROUP BY city_id, night, expected)
SELECT city_id, night, stays, expected, spread, abs(stays - expected) > 4 * greatest(spread, 1) AS unusual FROM spread
