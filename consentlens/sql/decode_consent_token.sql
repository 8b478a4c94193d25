-- Every event's token decoded into its four lists.
SELECT id,
       CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.enabled[*]') END AS vendors_enabled,
       CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.disabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.disabled[*]') END AS vendors_disabled,
       CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled[*]') END AS purposes_enabled,
       CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.disabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.disabled[*]') END AS purposes_disabled
FROM consent_events
