SELECT target AS url, count(DISTINCT url) AS in_links, count(*) AS records
FROM (SELECT url, unnest(list_distinct(outlinks)) AS target FROM link_records)
GROUP BY target
