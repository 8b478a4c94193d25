-- Seconds from first consent request to first answer at or after it, per site.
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
e AS (SELECT domain, "user".id AS uid, type, strptime(datetime, '%Y-%m-%d %H:%M:%S') AS t
           FROM survivors
           WHERE "user".id IS NOT NULL AND domain IS NOT NULL AND coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)),
a AS (SELECT domain, uid, min(t) AS a FROM e WHERE type = 'consent.asked' GROUP BY ALL),
w AS (SELECT a.domain, a.uid, date_diff('second', min(a.a), min(e.t)) AS wait
      FROM a JOIN e ON a.domain = e.domain AND a.uid = e.uid AND e.type = 'consent.given' AND e.t >= a.a
      GROUP BY ALL)
SELECT domain, count(*) AS users, CAST(quantile_disc(wait, 0.5) AS BIGINT) AS median_seconds,
       CAST(max(wait) AS BIGINT) AS max_seconds
FROM w GROUP BY domain
