-- Stretches of a site's hours with pageviews but no consent request.
WITH survivors AS (
    SELECT id, datetime, domain, type, "user", datehour, has_consent
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id
                   ORDER BY datetime DESC NULLS LAST, domain ASC NULLS FIRST, type ASC NULLS FIRST,
                            ("user" IS NOT NULL) ASC, "user".country ASC NULLS FIRST, "user".id ASC NULLS FIRST,
                            datehour ASC NULLS FIRST, left(md5("user".token), 8) ASC NULLS FIRST) AS rn
        FROM (SELECT *,
           coalesce(CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT'
                          AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY'
                         THEN json_array_length((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') > 0 END,
                    false) AS has_consent
              FROM consent_events))
    WHERE rn = 1
),
hours AS (
    SELECT domain, datehour, count(*) FILTER (WHERE type = 'pageview') AS views, count(*) FILTER (WHERE type = 'consent.asked') AS requests
    FROM survivors
    WHERE domain IS NOT NULL
    GROUP BY ALL),
sites AS (SELECT domain, sum(requests) / sum(views) AS rate FROM hours GROUP BY domain HAVING sum(views) > 0),
silent AS (
    SELECT h.*, (SELECT count(*) FROM hours o WHERE o.domain = h.domain AND o.requests > 0 AND o.datehour < h.datehour) AS stretch
    FROM hours h
    WHERE views > 0 AND requests = 0)
SELECT domain, min(datehour), max(datehour), count(*), sum(views)::bigint, sum(views) * any_value(rate)
FROM silent JOIN sites USING (domain)
GROUP BY domain, stretch
