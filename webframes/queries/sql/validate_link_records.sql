SELECT url, crawl_round, NULL::VARCHAR AS link, 'null_url' AS reason FROM link_records WHERE url IS NULL
UNION ALL
SELECT url, crawl_round, link,
  CASE WHEN link = '' THEN 'empty'
       WHEN regexp_matches(link, '[\x00-\x20]') THEN 'space'
       WHEN starts_with(link, '#') THEN 'fragment'
       WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.\-]*:')
            AND lower(regexp_extract(link, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) NOT IN ('http', 'https') THEN 'not_http'
       ELSE 'relative' END AS reason
FROM (SELECT url, crawl_round, unnest(outlinks) AS link FROM link_records)
WHERE NOT regexp_matches(link, '^(?i:https?)://') OR regexp_matches(link, '[\x00-\x20]') OR link = ''
