WITH posts AS (
    SELECT DISTINCT company_uid, date_trunc('month', created_ts)::DATE AS month FROM openings WHERE company_uid IS NOT NULL
), cohorts AS (SELECT company_uid, min(month) AS cohort_month FROM posts GROUP BY company_uid),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n_active
    FROM posts JOIN cohorts USING (company_uid) GROUP BY ALL
)
SELECT cohort_month, months_since, n_active, cohort_size, n_active / cohort_size AS retention FROM active JOIN sizes USING (cohort_month)
