SELECT url || chr(9) || redirect_from || chr(9) || replace(replace(html, chr(13), ''), chr(10), '') AS line
FROM crawl_docs
WHERE html IS NOT NULL AND url IS NOT NULL AND redirect_from IS NOT NULL
  AND NOT regexp_matches(url, '[\t\r\n]') AND NOT regexp_matches(redirect_from, '[\t\r\n]')
