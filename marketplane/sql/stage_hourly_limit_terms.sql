-- Contract hour limits and terms, unchanged.
SELECT id, terms_ids, opening_uid, weekly_hour_limit FROM contracts
