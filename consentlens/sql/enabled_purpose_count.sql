-- Number of enabled purposes of every event, null when unreadable.
SELECT id, CAST(len(CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled[*]') END) AS INTEGER) AS n_enabled
FROM consent_events
