WITH d AS (
  SELECT target AS url, count(DISTINCT url) AS in_links
  FROM (SELECT url, unnest(list_distinct(outlinks)) AS target FROM link_records)
  GROUP BY target
)
SELECT url, in_links, CAST(row_number() OVER (ORDER BY in_links DESC, url) AS INTEGER) AS rank
FROM d ORDER BY in_links DESC, url LIMIT 100
