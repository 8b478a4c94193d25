-- Problems of every report configuration.
WITH c AS (
    SELECT config_name, groupby_key AS k, output_cols AS o,
           CASE WHEN suffix(current_path, '/') THEN current_path ELSE current_path || '/' END AS cur,
           CASE WHEN suffix(input_path, '/') THEN input_path ELSE input_path || '/' END AS inp,
           CASE WHEN suffix(hist_path, '/') THEN hist_path ELSE hist_path || '/' END AS hist
    FROM report_configs),
p AS (
    SELECT config_name, list_sort(list_filter([
        CASE WHEN len(list_filter(k, lambda x: NOT list_contains(['id', 'datetime', 'domain', 'type', 'datehour',
             'source_file', 'user', 'user.country', 'user.id', 'user.token'], x))) > 0 THEN 'unknown_key' END,
        CASE WHEN len(list_distinct(k)) < len(k) THEN 'repeated_key' END,
        CASE WHEN len(list_filter(o, lambda x: NOT (list_contains(list_transform(k, lambda y: replace(y, '.', '_')), x)
             OR list_contains(['pageviews', 'pageviews_with_consent', 'consents_asked', 'consents_given',
                               'consents_given_with_consent', 'avg_pageviews_per_user'], x)))) > 0
             THEN 'unknown_output' END,
        CASE WHEN len(list_distinct(o)) < len(o) THEN 'repeated_output' END,
        CASE WHEN starts_with(cur, inp) OR starts_with(inp, cur) OR starts_with(cur, hist) OR starts_with(hist, cur)
             THEN 'current_overlaps' END], lambda x: x IS NOT NULL)) AS problems
    FROM c)
SELECT config_name, len(problems) = 0 AS valid, problems FROM p
