WITH b AS (SELECT DISTINCT booking_id, user_name, check_in, check_out FROM booking_log WHERE check_in < check_out),
pairs AS (SELECT a.booking_id, o.booking_id AS other, greatest(a.check_in, o.check_in) AS first, least(a.check_out, o.check_out) AS after
          FROM b a JOIN b o ON a.user_name = o.user_name AND a.booking_id <> o.booking_id
                           AND o.check_in < a.check_out AND a.check_in < o.check_out),
nights AS (SELECT booking_id, count(DISTINCT night) AS shared_nights
           FROM (SELECT booking_id, unnest(generate_series(first, after - 1, INTERVAL 1 DAY)) AS night FROM pairs) GROUP BY booking_id)
SELECT b.*, p.overlaps, n.shared_nights
FROM b JOIN (SELECT booking_id, count(*) AS overlaps FROM pairs GROUP BY booking_id) p USING (booking_id) JOIN nights n USING (booking_id)
