SELECT DISTINCT t.url FROM (SELECT unnest(outlinks) AS url FROM link_records) t
WHERE t.url NOT IN (SELECT url FROM link_records WHERE url IS NOT NULL)
