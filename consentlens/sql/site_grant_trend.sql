-- Per site and day: consent answers, grants, grant rate and its change from the site's previous day.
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
daily AS (
    SELECT domain, substr(datehour, 1, 10) AS day, count(*) AS answers,
           count(*) FILTER (WHERE has_consent) AS grants,
           count(*) FILTER (WHERE has_consent) / count(*) AS grant_rate
    FROM survivors
    WHERE type = 'consent.given'
    GROUP BY ALL)
SELECT *, grant_rate - lag(grant_rate) OVER (PARTITION BY domain ORDER BY day) AS rate_change
FROM daily
