-- Rows and files per hour folder of the event store.
SELECT datehour, count(*) AS rows, count(DISTINCT source_file) AS files
FROM consent_events
GROUP BY datehour
