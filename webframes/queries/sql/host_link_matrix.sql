WITH e AS (
  SELECT url AS src, unnest(outlinks) AS dst FROM link_records WHERE url IS NOT NULL
), h AS (
  SELECT src, dst,
    CASE WHEN regexp_matches(src, '^(?i:https?)://')
         THEN lower(regexp_extract(src, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS src_host,
    CASE WHEN regexp_matches(dst, '^(?i:https?)://')
         THEN lower(regexp_extract(dst, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS dst_host
  FROM e
)
SELECT src_host, dst_host, count(*) AS links, count(DISTINCT (src, dst)) AS pairs
FROM h WHERE src_host IS NOT NULL AND dst_host IS NOT NULL
GROUP BY src_host, dst_host
