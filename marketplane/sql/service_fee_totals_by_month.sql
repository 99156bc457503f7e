-- Monthly totals of distinct service-fee adjustments.
SELECT CAST(date_trunc('month', date_created) AS DATE) AS month, count(*) AS n_entries,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount, avg(CAST(service_fee_pct AS DOUBLE)) AS avg_fee_pct
FROM (SELECT DISTINCT * FROM ledger WHERE type = 'APAdjustment' AND accounting_subtype = 'Service Fee')
GROUP BY 1
