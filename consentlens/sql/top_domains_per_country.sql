-- The three sites with the most pageviews per visitor country.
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
SELECT user_country, CAST(rank AS INTEGER) AS rank, domain, pageviews
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_country ORDER BY pageviews DESC, domain ASC) AS rank
    FROM (
        SELECT "user".country AS user_country, domain, count(*) AS pageviews
        FROM survivors
        WHERE type = 'pageview' AND "user".country IS NOT NULL AND domain IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 3
