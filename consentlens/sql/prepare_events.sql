-- The latest copy of every event id with its consent token decoded: a struct whose vendors and purposes are
-- null unless they are JSON objects; null for a token that is not one JSON object.
SELECT id, datetime, domain, type, "user", datehour, source_file,
       CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT' THEN {
           'vendors': CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors') = 'OBJECT' THEN
                   {'enabled': CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.enabled[*]') END,
                    'disabled': CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.disabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.disabled[*]') END} END,
           'purposes': CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes') = 'OBJECT' THEN
                   {'enabled': CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled[*]') END,
                    'disabled': CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.disabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.disabled[*]') END} END} END AS user_token
FROM (SELECT *, row_number() OVER (
          PARTITION BY id
          ORDER BY datetime DESC NULLS LAST, domain ASC NULLS FIRST, type ASC NULLS FIRST,
                   ("user" IS NOT NULL) ASC, "user".country ASC NULLS FIRST, "user".id ASC NULLS FIRST, datehour ASC NULLS FIRST,
                   left(md5("user".token), 8) ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
      FROM (SELECT *,
           coalesce(CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT'
                          AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY'
                         THEN json_array_length((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') > 0 END,
                    false) AS has_consent
            FROM consent_events))
WHERE rn = 1
