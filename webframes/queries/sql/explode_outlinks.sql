SELECT url AS src, unnest(outlinks) AS dst, crawl_round FROM link_records
