-- Grant rates before and after each change of a site's banner.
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
answers AS (
    SELECT domain, strptime(datetime, '%Y-%m-%d %H:%M:%S') AS t, has_consent
    FROM survivors
    WHERE type = 'consent.given' AND coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)),
changes AS (
    SELECT domain, changed_at, coalesce(list(DISTINCT kind ORDER BY kind) FILTER (WHERE kind IS NOT NULL), []) AS kinds
    FROM banner_changes GROUP BY ALL),
spans AS (
    SELECT *, lag(changed_at) OVER w AS previous, lead(changed_at) OVER w AS next
    FROM changes WINDOW w AS (PARTITION BY domain ORDER BY changed_at)),
sides AS (
    SELECT s.domain, s.changed_at, s.kinds,
           count(*) FILTER (WHERE t < changed_at AND (previous IS NULL OR t >= previous)) AS ab,
           count(*) FILTER (WHERE has_consent AND t < changed_at AND (previous IS NULL OR t >= previous)) AS gb,
           count(*) FILTER (WHERE t >= changed_at AND (next IS NULL OR t < next)) AS aa,
           count(*) FILTER (WHERE has_consent AND t >= changed_at AND (next IS NULL OR t < next)) AS ga
    FROM spans s LEFT JOIN answers a ON s.domain = a.domain
    GROUP BY ALL)
SELECT domain, changed_at, kinds, ab AS answers_before, gb AS grants_before, gb / nullif(ab, 0) AS grant_rate_before,
       aa AS answers_after, ga AS grants_after, ga / nullif(aa, 0) AS grant_rate_after
FROM sides
