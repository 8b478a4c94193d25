-- The earliest delivered copy of every event id.
SELECT id, datetime, domain, type, "user", datehour, source_file
FROM (SELECT *, row_number() OVER (
          PARTITION BY id
          ORDER BY datetime ASC NULLS FIRST, domain ASC NULLS FIRST, type ASC NULLS FIRST,
                   ("user" IS NOT NULL) ASC, "user".country ASC NULLS FIRST, "user".id ASC NULLS FIRST, "user".token ASC NULLS FIRST,
                   datehour ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
      FROM consent_events)
WHERE rn = 1
