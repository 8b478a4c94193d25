-- Every event id delivered more than once.
SELECT id, sum(n) AS deliveries, count(DISTINCT datehour) AS hours,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM consent_events WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id
HAVING sum(n) >= 2
