-- The top-ranked quality prediction per client.
SELECT * EXCLUDE (row_rank) FROM {{client_quality_stage}} s WHERE row_rank = 1
