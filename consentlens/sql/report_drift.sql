-- Groups of the report that differ between on-time files (noticed at most two hours after their hour
-- folder closed) and all files: added, removed or changed, with both values.
WITH firsts AS (
    SELECT source_file, min(arrived_at) AS first_arrived_at, min(datehour) AS datehour
    FROM file_arrivals GROUP BY source_file),
on_time_files AS (
    SELECT source_file FROM firsts
    WHERE epoch_us(first_arrived_at - (strptime(datehour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR)) <= 2 * 3600e6),
on_time_events AS (
    SELECT * FROM consent_events WHERE source_file IN (SELECT source_file FROM on_time_files)),
survivors_before AS (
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
              FROM on_time_events))
    WHERE rn = 1
),
survivors_after AS (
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
report_before AS (
SELECT datehour, domain, "user".country AS user_country,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent) AS pageviews_with_consent,
       count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent) AS consents_given_with_consent,
       count(*) FILTER (WHERE type = 'pageview')
           / nullif(count(DISTINCT CASE WHEN type = 'pageview' THEN "user".id END), 0) AS avg_pageviews_per_user
FROM survivors_before
GROUP BY ALL
),
report_after AS (
SELECT datehour, domain, "user".country AS user_country,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent) AS pageviews_with_consent,
       count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent) AS consents_given_with_consent,
       count(*) FILTER (WHERE type = 'pageview')
           / nullif(count(DISTINCT CASE WHEN type = 'pageview' THEN "user".id END), 0) AS avg_pageviews_per_user
FROM survivors_after
GROUP BY ALL
),
b AS (SELECT *, true AS present FROM report_before),
a AS (SELECT *, true AS present FROM report_after)
SELECT CASE WHEN a.present THEN a.datehour ELSE b.datehour END AS datehour, CASE WHEN a.present THEN a.domain ELSE b.domain END AS domain, CASE WHEN a.present THEN a.user_country ELSE b.user_country END AS user_country,
       CASE WHEN b.present IS NULL THEN 'added' WHEN a.present IS NULL THEN 'removed' ELSE 'changed' END AS status,
       b.pageviews AS pageviews_before, a.pageviews AS pageviews_after,
       b.pageviews_with_consent AS pageviews_with_consent_before, a.pageviews_with_consent AS pageviews_with_consent_after,
       b.consents_asked AS consents_asked_before, a.consents_asked AS consents_asked_after,
       b.consents_given AS consents_given_before, a.consents_given AS consents_given_after,
       b.consents_given_with_consent AS consents_given_with_consent_before, a.consents_given_with_consent AS consents_given_with_consent_after,
       b.avg_pageviews_per_user AS avg_pageviews_per_user_before, a.avg_pageviews_per_user AS avg_pageviews_per_user_after
FROM b FULL OUTER JOIN a ON b.datehour IS NOT DISTINCT FROM a.datehour AND b.domain IS NOT DISTINCT FROM a.domain AND b.user_country IS NOT DISTINCT FROM a.user_country
WHERE b.pageviews IS DISTINCT FROM a.pageviews
   OR b.pageviews_with_consent IS DISTINCT FROM a.pageviews_with_consent
   OR b.consents_asked IS DISTINCT FROM a.consents_asked
   OR b.consents_given IS DISTINCT FROM a.consents_given
   OR b.consents_given_with_consent IS DISTINCT FROM a.consents_given_with_consent
   OR b.avg_pageviews_per_user IS DISTINCT FROM a.avg_pageviews_per_user
