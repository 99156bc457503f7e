-- Each distinct ledger row once.
SELECT DISTINCT * FROM ledger
