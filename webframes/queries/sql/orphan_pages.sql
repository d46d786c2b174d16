SELECT url,
  CASE WHEN regexp_matches(url, '^(?i:https?)://')
       THEN lower(regexp_extract(url, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS host,
  count(*) AS ok_fetches
FROM crawl_docs
WHERE status = 200
  AND url NOT IN (SELECT unnest(outlinks) FROM link_records)
GROUP BY url
