-- Visitors seen, asked, answering and granting consent, per day and site.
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
)
SELECT substr(datehour, 1, 10) AS day, domain,
       count(DISTINCT "user".id) AS visitors,
       count(DISTINCT CASE WHEN type = 'consent.asked' THEN "user".id END) AS asked_users,
       count(DISTINCT CASE WHEN type = 'consent.given' THEN "user".id END) AS answered_users,
       count(DISTINCT CASE WHEN type = 'consent.given' AND has_consent THEN "user".id END) AS granting_users
FROM survivors
WHERE "user".id IS NOT NULL
GROUP BY ALL
