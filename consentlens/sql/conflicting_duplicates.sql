-- Event ids whose latest copies tie on time but differ in content.
WITH v AS (SELECT *, count(*) AS n FROM consent_events WHERE id IS NOT NULL GROUP BY ALL),
     m AS (SELECT id AS mid, max(datetime) AS latest FROM v GROUP BY id)
SELECT id, any_value(latest) AS latest_datetime, sum(n) AS tied_rows, count(*) AS versions
FROM v JOIN m ON v.id = m.mid AND v.datetime IS NOT DISTINCT FROM m.latest
GROUP BY id
HAVING count(*) >= 2
