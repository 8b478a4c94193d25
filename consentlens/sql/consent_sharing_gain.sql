-- Per pair of sites: common visitors, and requests for consent after an answer on the other site only.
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
timed AS (
    SELECT domain, "user".id AS visitor, type, datetime
    FROM survivors
    WHERE domain IS NOT NULL AND "user".id IS NOT NULL AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
visits AS (SELECT DISTINCT domain, visitor FROM timed),
pairs AS (
    SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS common_visitors
    FROM visits a JOIN visits b ON a.visitor = b.visitor AND a.domain < b.domain
    GROUP BY ALL),
answers AS (SELECT domain, visitor, min(datetime) AS answered FROM timed WHERE type = 'consent.given' GROUP BY ALL),
saved AS (
    SELECT least(r.domain, other.domain) AS domain_a, greatest(r.domain, other.domain) AS domain_b, count(*) AS saved_requests
    FROM timed r
    JOIN answers other ON other.visitor = r.visitor AND other.domain <> r.domain AND other.answered < r.datetime
    LEFT JOIN answers own ON own.visitor = r.visitor AND own.domain = r.domain AND own.answered < r.datetime
    WHERE r.type = 'consent.asked' AND own.visitor IS NULL
    GROUP BY ALL)
SELECT domain_a, domain_b, common_visitors, coalesce(saved_requests, 0) AS saved_requests
FROM pairs LEFT JOIN saved USING (domain_a, domain_b)
