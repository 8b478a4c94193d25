-- Daily consent metrics in groups of at least ten visitors: by site and country, else by site, else by day.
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
days AS (SELECT *, left(datehour, 10) AS day, "user".country AS country FROM survivors),
by_country AS (
    SELECT day, domain, country FROM days GROUP BY ALL HAVING count(DISTINCT "user".id) >= 10),
after_country AS (
    SELECT * FROM days d WHERE NOT EXISTS (
        SELECT 1 FROM by_country g
        WHERE g.day IS NOT DISTINCT FROM d.day AND g.domain IS NOT DISTINCT FROM d.domain AND g.country IS NOT DISTINCT FROM d.country)),
by_site AS (
    SELECT day, domain FROM after_country GROUP BY ALL HAVING count(DISTINCT "user".id) >= 10),
after_site AS (
    SELECT * FROM after_country d WHERE NOT EXISTS (
        SELECT 1 FROM by_site g WHERE g.day IS NOT DISTINCT FROM d.day AND g.domain IS NOT DISTINCT FROM d.domain)),
grouped AS (
    SELECT 'country' AS level, day, domain, country, type, "user", has_consent FROM days
    UNION ALL SELECT 'site', day, domain, NULL, type, "user", has_consent FROM after_country
    UNION ALL SELECT 'day', day, NULL, NULL, type, "user", has_consent FROM after_site)
SELECT day, level, domain, country AS user_country, count(DISTINCT "user".id) AS visitors,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent) AS pageviews_with_consent,
       count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent) AS consents_given_with_consent,
       count(*) FILTER (WHERE type = 'pageview')
           / nullif(count(DISTINCT CASE WHEN type = 'pageview' THEN "user".id END), 0) AS avg_pageviews_per_user
FROM grouped
GROUP BY level, day, domain, country
HAVING count(DISTINCT "user".id) >= 10
