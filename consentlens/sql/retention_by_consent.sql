-- Visitors who come back so many days after their first consent answer on a site.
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
timed AS (
    SELECT domain, "user".id AS visitor, type, has_consent, datetime, try_strptime(datetime, '%Y-%m-%d %H:%M:%S')::date AS day
    FROM survivors
    WHERE domain IS NOT NULL AND "user".id IS NOT NULL AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
answers AS (
    SELECT domain, visitor, day AS answer_day, bool_and(has_consent) AS granted
    FROM timed
    WHERE type = 'consent.given'
      AND (domain, visitor, datetime) IN (SELECT (domain, visitor, min(datetime)) FROM timed WHERE type = 'consent.given' GROUP BY domain, visitor)
    GROUP BY ALL),
sizes AS (SELECT domain, answer_day, granted, count(*) AS size FROM answers GROUP BY ALL),
later AS (
    SELECT domain, answer_day, granted, (day - answer_day)::int AS days_later, count(DISTINCT visitor) AS visitors
    FROM answers JOIN timed USING (domain, visitor)
    WHERE type = 'pageview' AND day > answer_day
    GROUP BY ALL)
SELECT domain, answer_day, granted, 0 AS days_later, size AS visitors, 1.0::double AS share FROM sizes
UNION ALL
SELECT domain, answer_day, granted, days_later, visitors, visitors / size FROM later JOIN sizes USING (domain, answer_day, granted)
