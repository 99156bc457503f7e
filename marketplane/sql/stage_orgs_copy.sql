-- The organisations source, unchanged.
SELECT * FROM orgs
