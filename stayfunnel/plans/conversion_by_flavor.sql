-- Search booking rate by normalised app flavor.
WITH s AS (SELECT DISTINCT search_id, flavor, bounced_at FROM search_log)
SELECT CASE WHEN lower(trim(flavor)) = 'android' THEN 'Android'
            WHEN lower(trim(flavor)) = 'ios' THEN 'IOS' ELSE 'unknown' END AS flavor,
       count(*) AS searches, sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) / count(*) AS rate
FROM s GROUP BY 1
