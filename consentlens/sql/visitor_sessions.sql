-- Per site: visitor sessions split by 30 minutes of inactivity, pageviews per session, sessions with a consent request.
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
    SELECT domain, "user".id AS uid, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS t, id, type
    FROM survivors
    WHERE domain IS NOT NULL AND "user".id IS NOT NULL AND regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
s AS (
    SELECT *, lag(t) OVER (PARTITION BY domain, uid ORDER BY t, id NULLS FIRST) AS previous FROM e),
n AS (
    SELECT *, sum(CASE WHEN previous IS NULL OR date_diff('second', previous, t) > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY domain, uid ORDER BY t, id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session
    FROM s),
per_session AS (
    SELECT domain, uid, session, count(*) FILTER (WHERE type = 'pageview') AS pageviews,
           coalesce(bool_or(type = 'consent.asked'), false) AS asked
    FROM n GROUP BY ALL)
SELECT domain, count(*) AS sessions, count(DISTINCT uid) AS visitors,
       sum(pageviews) / count(*) AS pageviews_per_session,
       count(*) FILTER (WHERE asked) AS sessions_with_consent_asked
FROM per_session
GROUP BY domain
