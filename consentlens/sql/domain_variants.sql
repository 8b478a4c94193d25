-- Sites recorded under several spellings of one host name.
SELECT normalized_domain, list_sort(list(DISTINCT domain)) AS variants, count(*) AS rows
FROM (SELECT domain,
             lower(regexp_replace(regexp_replace(regexp_replace(domain, '^\s+|\s+$', '', 'g'),
                                                 '^https?://', ''), '/$', '')) AS normalized_domain
      FROM consent_events WHERE domain IS NOT NULL)
GROUP BY normalized_domain
HAVING count(DISTINCT domain) >= 2
