-- Hour folders and latest time of every event id, over the announced files.
SELECT id, list(DISTINCT datehour ORDER BY datehour) AS datehours, max(datetime) AS latest_datetime
FROM consent_events
WHERE source_file IN (SELECT source_file FROM file_arrivals WHERE feed = 'events')
GROUP BY id
