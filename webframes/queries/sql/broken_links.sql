WITH w AS (
  SELECT url, status FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY (html IS NOT NULL) DESC, crawl_round DESC,
        html DESC NULLS LAST, status DESC NULLS LAST, error DESC NULLS LAST,
        redirect_from DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
    FROM crawl_docs
  ) WHERE rn = 1
), e AS (
  SELECT DISTINCT url AS src, unnest(outlinks) AS dst FROM link_records WHERE url IS NOT NULL
)
SELECT e.src, e.dst, w.status FROM e JOIN w ON w.url = e.dst
WHERE w.status IS NULL OR w.status >= 400
