-- The report over the first days, then over all of them, as readers find them one after the other.
SELECT 'stopped' AS moment, * FROM (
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
              FROM consent_events WHERE datehour < '2024-03-08'))
    WHERE rn = 1
)
SELECT datehour, domain, "user".country AS user_country,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent) AS pageviews_with_consent,
       count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent) AS consents_given_with_consent,
       count(*) FILTER (WHERE type = 'pageview')
           / nullif(count(DISTINCT CASE WHEN type = 'pageview' THEN "user".id END), 0) AS avg_pageviews_per_user
FROM survivors
GROUP BY ALL)
UNION ALL
SELECT 'resumed' AS moment, * FROM (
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
SELECT datehour, domain, "user".country AS user_country,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent) AS pageviews_with_consent,
       count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent) AS consents_given_with_consent,
       count(*) FILTER (WHERE type = 'pageview')
           / nullif(count(DISTINCT CASE WHEN type = 'pageview' THEN "user".id END), 0) AS avg_pageviews_per_user
FROM survivors
GROUP BY ALL)
