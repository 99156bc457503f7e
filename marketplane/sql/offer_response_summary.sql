-- Latest response time and visibility per offer.
SELECT offer_instance_id AS offer_id,
       max(CASE WHEN state IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN', 'EXPIRED', 'CANCELED', 'CHANGED') THEN event_ts END) AS offer_response_ts,
       bool_or(state = 'ACTIVE') AS is_visible_offer
FROM offer_events
WHERE state IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN', 'EXPIRED', 'CANCELED', 'CHANGED', 'ACTIVE')
GROUP BY 1
