-- Per visitor country: seconds from a visitor's first pageview on a site to their first consent answer there.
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
e AS (
    SELECT domain, "user".id AS uid, "user".country AS country, type,
           try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS t
    FROM survivors
    WHERE "user".id IS NOT NULL AND domain IS NOT NULL AND regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
first_view AS (SELECT domain, uid, min(t) AS p FROM e WHERE type = 'pageview' GROUP BY ALL),
answers AS (SELECT domain, uid, t AS g, min(country) AS country FROM e WHERE type = 'consent.given' GROUP BY ALL),
firsts AS (
    SELECT f.domain, f.uid, min(f.p) AS p, min({'g': a.g, 'c': a.country}).g AS g, min({'g': a.g, 'c': a.country}).c AS country
    FROM first_view f JOIN answers a ON f.domain = a.domain AND f.uid = a.uid AND a.g >= f.p
    GROUP BY ALL),
waits AS (SELECT country AS user_country, date_diff('second', p, g) AS wait FROM firsts)
SELECT user_country, count(*) AS visitors,
       CAST(quantile_disc(wait, 0.5) AS BIGINT) AS median_seconds,
       CAST(quantile_disc(wait, 0.9) AS BIGINT) AS p90_seconds,
       CAST(max(wait) AS BIGINT) AS max_seconds
FROM waits
GROUP BY user_country
