-- Visitors answering, and visitors who granted then later answered without consent, per site.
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
SELECT domain, count(*) AS answering_users,
       count(*) FILTER (WHERE first_grant < last_refusal) AS withdrawing_users
FROM (
    SELECT domain, "user".id AS uid,
           min(CASE WHEN has_consent THEN datetime END) AS first_grant,
           max(CASE WHEN NOT has_consent THEN datetime END) AS last_refusal
    FROM survivors
    WHERE type = 'consent.given' AND "user".id IS NOT NULL AND domain IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL)
GROUP BY domain
