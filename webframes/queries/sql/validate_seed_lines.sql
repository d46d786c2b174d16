WITH c AS (
  SELECT seed_file, line_offset, line,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cleaned
  FROM seed_lines
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(cleaned, '^(?i:https?)://')
         THEN lower(regexp_extract(cleaned, '^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) END AS host
  FROM c
)
SELECT seed_file, line_offset, line,
  CASE WHEN cleaned = '' THEN 'blank'
       WHEN host IS NULL OR host = '' THEN 'no_host'
       ELSE 'space' END AS reason
FROM t
WHERE cleaned = '' OR host IS NULL OR host = '' OR regexp_matches(cleaned, '[\x00-\x20]')
