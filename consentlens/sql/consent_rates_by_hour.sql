-- Share of pageviews with consent and share of answers granting it, per hour folder.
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
SELECT datehour,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent)
           / nullif(count(*) FILTER (WHERE type = 'pageview'), 0) AS pageview_consent_rate,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent)
           / nullif(count(*) FILTER (WHERE type = 'consent.given'), 0) AS grant_rate
FROM survivors
GROUP BY datehour
