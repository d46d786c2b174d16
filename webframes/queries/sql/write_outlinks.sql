SELECT url, outlinks, parse_stamp, outlink_type FROM link_records
WHERE url IS NOT NULL AND NOT regexp_matches(url, '[\t\r\n]')
