SELECT
  CASE WHEN regexp_matches(url, '^(?i:https?)://')
       THEN lower(regexp_extract(url, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS host,
  count(*) AS rows,
  count(DISTINCT url) AS urls,
  count(*) FILTER (WHERE status = 200) AS ok_rows,
  count(*) FILTER (WHERE status IS NULL) AS failed_rows,
  count(*) FILTER (WHERE status >= 400) AS error_rows,
  CAST(coalesce(sum(octet_length(encode(html))), 0) AS BIGINT) AS html_bytes,
  min(fetched_at) AS first_fetch,
  max(fetched_at) AS last_fetch
FROM crawl_docs GROUP BY 1
