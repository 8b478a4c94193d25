-- The default report as of every run of its configuration whose snapshot no run wrote.
WITH paths AS (
    SELECT r.config_name, r.wrote_history, date_trunc('second', r.started_at) AS run_at,
           CASE WHEN suffix(c.hist_path, '/') THEN c.hist_path ELSE c.hist_path || '/' END
               || strftime(r.started_at, 'year=%Y/month=%m/day=%d/%H%M%S') AS history_path
    FROM report_runs r JOIN report_configs c USING (config_name)),
missing AS (
    SELECT DISTINCT run_at FROM paths
    WHERE config_name = 'hourly_site_country' AND wrote_history IS NOT TRUE
      AND history_path NOT IN (SELECT history_path FROM paths WHERE wrote_history)),
files AS (SELECT source_file, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY source_file),
survivors AS (
    SELECT run_at, id, datetime, domain, type, "user", datehour, has_consent
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY run_at, id
                   ORDER BY datetime DESC NULLS LAST, domain ASC NULLS FIRST, type ASC NULLS FIRST,
                            ("user" IS NOT NULL) ASC, "user".country ASC NULLS FIRST, "user".id ASC NULLS FIRST,
                            datehour ASC NULLS FIRST, left(md5("user".token), 8) ASC NULLS FIRST) AS rn
        FROM (SELECT *,
           coalesce(CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT'
                          AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY'
                         THEN json_array_length((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') > 0 END,
                    false) AS has_consent
              FROM consent_events JOIN files USING (source_file) JOIN missing ON arrived_at <= run_at))
    WHERE rn = 1
)
SELECT run_at, datehour, domain, "user".country AS user_country,
       count(*) FILTER (WHERE type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE type = 'pageview' AND has_consent) AS pageviews_with_consent,
       count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
       count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
       count(*) FILTER (WHERE type = 'consent.given' AND has_consent) AS consents_given_with_consent,
       count(*) FILTER (WHERE type = 'pageview')
           / nullif(count(DISTINCT CASE WHEN type = 'pageview' THEN "user".id END), 0) AS avg_pageviews_per_user
FROM survivors
GROUP BY run_at, datehour, domain, "user".country
