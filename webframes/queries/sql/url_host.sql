SELECT url,
  CASE WHEN regexp_matches(url, '^(?i:https?)://')
       THEN lower(regexp_extract(url, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS host,
  split_part(replace(url, 'http://', ''), '/', 1) AS legacy_host
FROM (SELECT DISTINCT url FROM crawl_docs)
