SELECT url, redirect_from, html, status, error, crawl_round, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY (html IS NOT NULL) DESC, crawl_round DESC,
      html DESC NULLS LAST, status DESC NULLS LAST, error DESC NULLS LAST,
      redirect_from DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
  FROM crawl_docs
) WHERE rn = 1
