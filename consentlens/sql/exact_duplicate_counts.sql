-- Per hour folder: rows, distinct rows and exact repeats.
SELECT datehour, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM consent_events GROUP BY ALL)
GROUP BY datehour
