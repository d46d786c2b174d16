WITH s AS (
  SELECT crawl_round, octet_length(encode(html)) AS size,
         row_number() OVER (PARTITION BY crawl_round ORDER BY octet_length(encode(html))) AS pos,
         count(*) OVER (PARTITION BY crawl_round) AS pages
  FROM crawl_docs WHERE html IS NOT NULL
)
SELECT crawl_round, any_value(pages) AS pages,
  CAST(max(size) FILTER (WHERE pos = greatest(1, ceil(0.5 * pages))) AS BIGINT) AS p50,
  CAST(max(size) FILTER (WHERE pos = greatest(1, ceil(0.9 * pages))) AS BIGINT) AS p90,
  CAST(max(size) FILTER (WHERE pos = greatest(1, ceil(0.99 * pages))) AS BIGINT) AS p99
FROM s GROUP BY crawl_round
