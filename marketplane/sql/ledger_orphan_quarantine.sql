-- Ledger rows that reach no contract terms, with the reason.
WITH known AS (SELECT DISTINCT terms_id FROM {{contract_terms_crosswalk}} x),
p AS (
    SELECT entry_id, related_assignment,
           CASE WHEN regexp_full_match(trim(related_assignment), '[+-]?[0-9]+') THEN TRY_CAST(trim(related_assignment) AS BIGINT) END AS tid
    FROM ledger
)
SELECT * FROM (
    SELECT entry_id, related_assignment,
           CASE WHEN related_assignment IS NULL THEN 'null'
                WHEN tid IS NULL THEN 'not_integer'
                WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.terms_id = p.tid) THEN 'unknown_terms' END AS reason
    FROM p
) WHERE reason IS NOT NULL
