-- Each event's id with the members of its user record as flat columns.
SELECT id, "user".country AS user_country, "user".id AS user_id, "user".token AS user_token
FROM consent_events
