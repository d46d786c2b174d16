SELECT DISTINCT t.url, 5 AS crawl_round
FROM (SELECT unnest(outlinks) AS url FROM link_records WHERE crawl_round = 4) t
WHERE t.url NOT IN (SELECT url FROM link_records WHERE crawl_round = 4 AND url IS NOT NULL)
