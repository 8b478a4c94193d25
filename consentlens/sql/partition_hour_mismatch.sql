-- Rows whose event time is inside, before or after their hour folder.
WITH t AS (
    SELECT datehour,
           CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
           strptime(datehour, '%Y-%m-%d-%H') AS start
    FROM consent_events)
SELECT datehour, count(*) AS rows,
       count(*) FILTER (WHERE ts >= start AND ts < start + INTERVAL 1 HOUR) AS in_hour,
       count(*) FILTER (WHERE ts < start) AS before_hour,
       count(*) FILTER (WHERE ts >= start + INTERVAL 1 HOUR) AS after_hour,
       count(*) FILTER (WHERE ts IS NULL) AS unreadable
FROM t
GROUP BY datehour
