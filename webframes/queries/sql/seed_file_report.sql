WITH c AS (
  SELECT seed_file, line,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cleaned
  FROM seed_lines
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(cleaned, '^(?i:https?)://')
         THEN lower(regexp_extract(cleaned, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS host
  FROM c
), r AS (
  SELECT *, CASE WHEN cleaned = '' THEN 'blank'
                 WHEN host IS NULL OR host = '' THEN 'no_host'
                 WHEN regexp_matches(cleaned, '[\x00-\x20]') THEN 'space' END AS reason
  FROM t
)
SELECT seed_file,
  count(*) AS lines,
  count(*) FILTER (WHERE reason = 'blank') AS blank,
  count(*) FILTER (WHERE reason IN ('no_host', 'space')) AS unusable,
  count(DISTINCT cleaned) FILTER (WHERE reason IS NULL) AS distinct_urls,
  count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT cleaned) FILTER (WHERE reason IS NULL) AS repeats,
  CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM r GROUP BY seed_file
