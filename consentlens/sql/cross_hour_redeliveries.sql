-- Events whose latest copy lies in another hour folder than an earlier copy.
WITH h AS (SELECT id, datehour, max(datetime) AS hmax FROM consent_events WHERE id IS NOT NULL GROUP BY ALL),
     m AS (SELECT *, (hmax IS NOT DISTINCT FROM max(hmax) OVER (PARTITION BY id)) AS is_latest FROM h),
     t AS (SELECT id, any_value(datehour) AS to_datehour FROM m WHERE is_latest GROUP BY id HAVING count(*) = 1)
SELECT m.datehour AS from_datehour, t.to_datehour, count(*) AS events
FROM m JOIN t USING (id)
WHERE NOT m.is_latest
GROUP BY ALL
