WITH fetches AS (
  SELECT DISTINCT url, epoch_us(fetched_at) AS micros
  FROM crawl_docs WHERE status = 200 AND fetched_at IS NOT NULL),
gaps AS (
  SELECT url, micros - lag(micros) OVER (PARTITION BY url ORDER BY micros) AS gap FROM fetches)
SELECT
  CASE WHEN regexp_matches(url, '^(?i:https?)://')
       THEN lower(regexp_extract(url, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS host,
  count(*) AS intervals,
  median(gap) / 1000000 AS median_seconds
FROM gaps WHERE gap IS NOT NULL GROUP BY 1
