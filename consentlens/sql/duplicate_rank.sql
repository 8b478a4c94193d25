-- Every delivery numbered within its event id, latest first.
SELECT id, datetime,
       CAST(row_number() OVER (PARTITION BY id ORDER BY datetime DESC NULLS LAST) AS INTEGER) AS rank
FROM consent_events
