-- Posts the enriched openings drop, with the first failing rule.
SELECT uid, status, site_source, drop_reason AS reason FROM {{opening_rules}} k WHERE drop_reason IS NOT NULL
