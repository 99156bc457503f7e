-- Daily post counts and posted amounts per normalised status.
SELECT CAST(created_ts AS DATE) AS day, upper(trim(status)) AS status, count(*) AS n_posts,
       count(*) FILTER (WHERE is_premium) AS n_premium,
       CAST(sum(TRY_CAST(nullif(amount, '') AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS total_amount
FROM openings GROUP BY 1, 2
