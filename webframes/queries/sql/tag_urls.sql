SELECT url, true AS crawled FROM link_records WHERE url IS NOT NULL
UNION ALL
SELECT unnest(outlinks) AS url, false AS crawled FROM link_records
