-- Per site and number of vendors listed in the answer's token: answers, grants and grant rate.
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
    SELECT domain, has_consent,
           CAST(len(list_distinct(list_filter(list_concat(coalesce(CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.enabled[*]') END, []),
                                                          coalesce(CASE WHEN json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.disabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.vendors.disabled[*]') END, [])),
                                              lambda x: x IS NOT NULL))) AS INTEGER) AS vendors
    FROM survivors
    WHERE type = 'consent.given')
SELECT domain, vendors, count(*) AS answers, count(*) FILTER (WHERE has_consent) AS grants,
       count(*) FILTER (WHERE has_consent) / count(*) AS grant_rate
FROM answers
GROUP BY ALL
