-- Each value-model score with every segment band containing its amount.
WITH segments(quality_value, quality_segment_name, min_value, max_value) AS (
    VALUES (1, 'Low', 0, 2000), (2, 'Developing', 2000, 10000), (3, 'Solid', 10000, 50000),
           (4, 'Strong', 50000, 250000), (5, 'Top', 250000, 100000000)
)
SELECT q.score_id, q.dollar_amount, s.quality_value, s.quality_segment_name
FROM quality_scores q JOIN segments s ON q.dollar_amount BETWEEN s.min_value AND s.max_value
WHERE q.source = 'value_model' AND q.dollar_amount IS NOT NULL
