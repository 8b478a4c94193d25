-- Per site: answering visitors, visitors whose consecutive answers flip, and the flips.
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
    SELECT domain, "user".id AS uid, has_consent,
           lag(has_consent) OVER (PARTITION BY domain, "user".id ORDER BY datetime, id) AS previous
    FROM survivors
    WHERE type = 'consent.given' AND "user".id IS NOT NULL AND domain IS NOT NULL AND datetime IS NOT NULL),
per_user AS (
    SELECT domain, uid, count(*) FILTER (WHERE previous IS NOT NULL AND previous <> has_consent) AS flips
    FROM answers GROUP BY ALL)
SELECT domain, count(*) AS answering_users, count(*) FILTER (WHERE flips > 0) AS changing_users,
       sum(flips) AS flips
FROM per_user
GROUP BY domain
