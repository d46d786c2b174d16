WITH seen AS (
  SELECT url FROM link_records WHERE url IS NOT NULL
  UNION SELECT url FROM crawl_docs WHERE url IS NOT NULL
  UNION SELECT redirect_from FROM crawl_docs WHERE redirect_from IS NOT NULL
)
SELECT DISTINCT t.url FROM (SELECT unnest(outlinks) AS url FROM link_records) t
WHERE t.url NOT IN (SELECT url FROM seen)
