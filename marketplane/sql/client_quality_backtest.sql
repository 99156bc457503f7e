WITH predictions AS (
-- Client-quality mart, written for DuckDB over the raw tables: both prediction branches, ranked per client.
WITH segments(quality_value, quality_segment_name, min_value, max_value) AS (
    VALUES (1, 'Low', 0, 2000), (2, 'Developing', 2000, 10000), (3, 'Solid', 10000, 50000),
           (4, 'Strong', 50000, 250000), (5, 'Top', 250000, 100000000)
),
clients AS (SELECT uid AS client_key, legacy_ref AS client_id FROM orgs WHERE type = 1 AND legacy_type = 1),
posts AS (SELECT uid AS post_key, company_uid, CAST(created_ts AS DATE) AS post_date, is_premium AS is_fjp FROM openings),
label_rows AS (
    SELECT c.client_id, c.client_key AS agora_company_id, p.post_key AS post_id, p.post_key AS agora_post_id,
           s.quality_value AS projected_client_quality_value, s.quality_segment_name AS projected_client_quality_segment,
           c.client_key, p.post_key, p.post_date, p.is_fjp, 'match.fjp_ltv' AS src_table_name
    FROM quality_scores q
    JOIN posts p ON p.post_key = TRY_CAST(q.opening AS BIGINT)
    JOIN clients c ON c.client_id = TRY_CAST(q.employer AS BIGINT)
    JOIN segments s ON s.quality_value = q.pred_label
    WHERE q.source = 'label_model'
),
value_rows AS (
    SELECT c.client_id, c.client_key AS agora_company_id, p.post_key AS post_id, TRY_CAST(q.opening_uid AS BIGINT) AS agora_post_id,
           s.quality_value AS projected_client_quality_value, s.quality_segment_name AS projected_client_quality_segment,
           c.client_key, p.post_key, p.post_date, p.is_fjp, 'cltvv2.openings' AS src_table_name
    FROM quality_scores q
    JOIN posts p ON p.post_key = TRY_CAST(q.opening AS BIGINT)
    JOIN clients c ON c.client_key = p.company_uid
    JOIN segments s ON q.dollar_amount BETWEEN s.min_value AND s.max_value
    WHERE q.source = 'value_model'
),
both_rows AS (SELECT * FROM value_rows UNION ALL SELECT * FROM label_rows)
SELECT *, CAST(row_number() OVER (
    PARTITION BY client_key
    ORDER BY is_fjp DESC NULLS FIRST, post_date ASC NULLS LAST, src_table_name, post_key,
             projected_client_quality_value, agora_post_id ASC NULLS LAST) AS BIGINT) AS row_rank
FROM both_rows
), counted AS (
    SELECT src_table_name, projected_client_quality_value,
           CASE WHEN spend_12m >= 250000 THEN 5 WHEN spend_12m >= 50000 THEN 4 WHEN spend_12m >= 10000 THEN 3 WHEN spend_12m >= 2000 THEN 2 ELSE 1 END
               AS realised_quality_value, count(*) AS n_predictions
    FROM predictions JOIN client_spend s ON s.opening_uid = post_key WHERE spend_12m >= 0 GROUP BY ALL
)
SELECT *, n_predictions / sum(n_predictions) OVER (PARTITION BY src_table_name, projected_client_quality_value) AS realised_share FROM counted
