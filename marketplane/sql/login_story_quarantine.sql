-- Stories the login jobs cannot use, with the first reason.
SELECT * FROM (
    SELECT story_id, user_id, template_id,
           CASE WHEN user_id IS NOT NULL AND NOT (regexp_full_match(user_id, '[+-]?[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL) THEN 'bad_user_id'
                WHEN template_id IS NOT NULL AND NOT (regexp_full_match(template_id, '[+-]?[0-9]+') AND TRY_CAST(template_id AS BIGINT) IS NOT NULL) THEN 'bad_template_id'
                WHEN request_id IS NULL AND request_id1 IS NULL THEN 'no_request' END AS reason
    FROM login_events
) WHERE reason IS NOT NULL
