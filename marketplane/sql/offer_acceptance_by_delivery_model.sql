-- Accepted share of offers per delivery model.
SELECT delivery_model, count(*) AS n_offers, count(*) FILTER (WHERE state = 'ACCEPTED') AS n_accepted,
       CAST(count(*) FILTER (WHERE state = 'ACCEPTED') AS DOUBLE) / count(*) AS acceptance_rate
FROM offers GROUP BY 1
