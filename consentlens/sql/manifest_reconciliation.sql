-- Delivered data files reconciled with the landing manifest.
WITH d AS (
    SELECT source_file, count(*) AS n, 'events' AS data_feed FROM consent_events GROUP BY ALL
    UNION ALL
    SELECT source_file, count(*) AS n, 'partner' AS data_feed FROM event_lines GROUP BY ALL),
dd AS (SELECT source_file, sum(n) AS data_rows, min(data_feed) AS data_feed FROM d GROUP BY source_file),
a AS (SELECT source_file, count(*) AS notices, min(arrived_at) AS first_arrived_at, min(feed) AS notice_feed
      FROM file_arrivals GROUP BY source_file),
f AS (SELECT coalesce(dd.source_file, a.source_file) AS source_file,
             coalesce(a.notice_feed, dd.data_feed) AS feed,
             coalesce(dd.data_rows, 0) AS data_rows, coalesce(a.notices, 0) AS notices, a.first_arrived_at
      FROM dd FULL OUTER JOIN a ON dd.source_file = a.source_file)
SELECT source_file, feed, CAST(data_rows AS BIGINT) AS data_rows, notices, first_arrived_at,
       CASE WHEN data_rows > 0 AND notices = 0 THEN 'missing_notice'
            WHEN notices > 0 AND data_rows = 0 THEN 'no_data'
            WHEN notices > 1 THEN 'repeated_notice'
            ELSE 'ok' END AS status
FROM f
