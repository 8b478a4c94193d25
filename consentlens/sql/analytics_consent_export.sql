-- Events of visitors whose latest answer on the site allows analytics.
WITH survivors AS (
    SELECT id, datetime, domain, type, "user", datehour, has_consent
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id
                   ORDER BY datetime DESC NULLS LAST, domain ASC NULLS FIRST, type ASC NULLS FIRST,
                            ("user" IS NOT NULL) ASC, "user".country ASC NULLS FIRST, "user".id ASC NULLS FIRST,
                            datehour ASC NULLS FIRST, left(md5("user".token), 8) ASC NULLS FIRST) AS rn
        FROM (SELECT *,
           coalesce(CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT'
                          AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY'
                         THEN json_array_length((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') > 0 END,
                    false) AS has_consent
              FROM consent_events))
    WHERE rn = 1
),
answers AS (
    SELECT "user".id AS user_id, domain, datetime,
           coalesce(list_contains(CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled[*]') END, 'analytics'), false) AS allows
    FROM survivors
    WHERE type = 'consent.given' AND "user".id IS NOT NULL AND domain IS NOT NULL),
latest AS (
    SELECT user_id, domain, allows FROM answers
    QUALIFY rank() OVER (PARTITION BY user_id, domain ORDER BY datetime DESC NULLS LAST) = 1),
allowed AS (SELECT user_id, domain FROM latest GROUP BY ALL HAVING bool_and(allows))
SELECT id, datetime, s.domain, type, "user".id AS user_id, "user".country AS user_country, datehour
FROM survivors s JOIN allowed a ON s.domain = a.domain AND s."user".id = a.user_id
