-- The visitor id of pageview events, null elsewhere.
SELECT id, CASE WHEN type = 'pageview' THEN "user".id END AS pageview_user_id
FROM consent_events
