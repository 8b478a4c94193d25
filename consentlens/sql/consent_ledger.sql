-- Periods in which a visitor allowed the same purposes on a site.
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
    SELECT "user".id AS user_id, domain, datetime,
           list_filter(coalesce(CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled[*]') END, []), lambda x: x IS NOT NULL) AS entries
    FROM survivors
    WHERE type = 'consent.given' AND "user".id IS NOT NULL AND domain IS NOT NULL AND coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)),
moments AS (SELECT user_id, domain, datetime, count(*) AS tokens FROM answers GROUP BY ALL),
entries AS (SELECT user_id, domain, datetime, unnest(list_distinct(entries)) AS entry FROM answers),
kept AS (
    SELECT user_id, domain, datetime, entry
    FROM (SELECT user_id, domain, datetime, entry, count(*) AS n FROM entries GROUP BY ALL)
    JOIN moments USING (user_id, domain, datetime)
    WHERE n = tokens),
allowed AS (
    SELECT user_id, domain, datetime, coalesce(list(entry ORDER BY entry) FILTER (WHERE entry IS NOT NULL), []) AS allowed
    FROM moments LEFT JOIN kept USING (user_id, domain, datetime)
    GROUP BY ALL),
starts AS (
    SELECT * FROM allowed
    QUALIFY lag(allowed) OVER (PARTITION BY user_id, domain ORDER BY datetime) IS DISTINCT FROM allowed)
SELECT user_id, domain, datetime AS valid_from,
       lead(datetime) OVER (PARTITION BY user_id, domain ORDER BY datetime) AS valid_to, allowed AS purposes
FROM starts
