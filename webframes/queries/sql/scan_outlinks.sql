SELECT url, outlinks, parse_stamp, outlink_type, crawl_round FROM link_records
