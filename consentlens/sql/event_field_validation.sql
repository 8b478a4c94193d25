-- Rule violations of delivered events, field by field.
SELECT rule, violations FROM (
    SELECT
      count(*) FILTER (WHERE id IS NULL) AS id_null,
      count(*) FILTER (WHERE id IS NOT NULL
          AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS id_not_uuid,
      count(*) FILTER (WHERE NOT coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS datetime_invalid,
      count(*) FILTER (WHERE domain IS NULL OR domain <> lower(trim(domain))
          OR contains(domain, '/') OR contains(domain, ':')) AS domain_not_normal,
      count(*) FILTER (WHERE type IS NULL OR type NOT IN ('pageview', 'consent.asked', 'consent.given')) AS type_unknown,
      count(*) FILTER (WHERE "user" IS NULL) AS user_missing,
      count(*) FILTER (WHERE "user" IS NOT NULL AND "user".id IS NULL) AS user_id_null,
      count(*) FILTER (WHERE "user" IS NOT NULL
          AND NOT coalesce(regexp_full_match("user".country, '[A-Z]{2}'), false)) AS country_invalid,
      count(*) FILTER (WHERE "user" IS NOT NULL AND NOT coalesce(json_type((CASE WHEN json_valid(trim("user".token)) THEN trim("user".token) END)) = 'OBJECT', false)) AS token_unreadable
    FROM consent_events)
UNPIVOT (violations FOR rule IN (id_null, id_not_uuid, datetime_invalid, domain_not_normal, type_unknown,
                                 user_missing, user_id_null, country_invalid, token_unreadable))
