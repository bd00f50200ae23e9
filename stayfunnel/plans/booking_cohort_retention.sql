-- Users per first-booking month active again k months later.
WITH m AS (SELECT DISTINCT user_name, CAST(date_trunc('month', ts) AS DATE) AS month
           FROM booking_log WHERE ts IS NOT NULL),
c AS (SELECT user_name, month, min(month) OVER (PARTITION BY user_name) AS cohort_month FROM m),
a AS (
    SELECT cohort_month,
           CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS month_offset,
           count(*) AS active_users
    FROM c GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_offset, a.active_users, z.active_users AS cohort_size
FROM a JOIN a z ON a.cohort_month = z.cohort_month AND z.month_offset = 0
