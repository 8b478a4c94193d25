-- Pageviews whose consent disagrees with the visitor's last answer on the site.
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
visits AS (
    SELECT domain, "user".id AS uid, type, has_consent, strptime(datetime, '%Y-%m-%d %H:%M:%S') AS t
    FROM survivors
    WHERE "user".id IS NOT NULL AND domain IS NOT NULL AND coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)),
answers AS (SELECT domain, uid, t, bool_and(has_consent) AS grants FROM visits WHERE type = 'consent.given' GROUP BY ALL),
views AS (SELECT * FROM visits WHERE type = 'pageview')
SELECT v.domain, count(*) AS pageviews,
       count(*) FILTER (WHERE has_consent AND grants IS NULL) AS consent_unanswered,
       count(*) FILTER (WHERE has_consent AND NOT grants) AS consent_after_refusal,
       count(*) FILTER (WHERE NOT has_consent AND grants) AS no_consent_after_grant
FROM views v ASOF LEFT JOIN answers a ON v.domain = a.domain AND v.uid = a.uid AND v.t >= a.t
GROUP BY v.domain
