-- Per hour folder, surviving events delivered after their event hour had closed, and their share.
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
SELECT datehour, count(*) AS events,
       count(*) FILTER (WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') < strptime(datehour, '%Y-%m-%d-%H'))
           AS late_events,
       count(*) FILTER (WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') < strptime(datehour, '%Y-%m-%d-%H'))
           / count(*) AS late_share
FROM survivors
GROUP BY datehour
