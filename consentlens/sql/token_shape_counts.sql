-- Surviving events per site by token shape.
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
)
SELECT domain, shape, count(*) AS events
FROM (SELECT domain,
             CASE WHEN "user" IS NULL OR "user".token IS NULL OR trim(regexp_replace("user".token, '\s', ' ', 'g')) = ''
                      THEN 'missing'
                  WHEN NOT coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) THEN 'unreadable'
                  WHEN e = 0 AND d = 0 THEN 'undecided'
                  WHEN d = 0 THEN 'granted'
                  WHEN e = 0 THEN 'refused'
                  ELSE 'partial' END AS shape
      FROM (SELECT *,
                   coalesce(len(list_filter(CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.enabled[*]') END, lambda x: x IS NOT NULL)), 0) AS e,
                   coalesce(len(list_filter(CASE WHEN coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.disabled') = 'ARRAY' THEN json_extract_string((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END), '$.purposes.disabled[*]') END, lambda x: x IS NOT NULL)), 0) AS d
            FROM survivors))
GROUP BY ALL
