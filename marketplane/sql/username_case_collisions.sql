-- Usernames shared by several person rows once case is folded.
SELECT lower(legacy_id) AS username, count(*) AS n_persons, count(DISTINCT legacy_id) AS n_spellings
FROM persons WHERE legacy_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
