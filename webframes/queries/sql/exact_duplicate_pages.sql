WITH w AS (
  SELECT url, status, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY (html IS NOT NULL) DESC, crawl_round DESC,
        html DESC NULLS LAST, status DESC NULLS LAST, error DESC NULLS LAST,
        redirect_from DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
    FROM crawl_docs
  ) WHERE rn = 1
)
SELECT list_sort(list(url))[1] AS first_url, count(*) AS n_urls, list_sort(list(url)) AS urls
FROM w WHERE status = 200 AND html <> ''
GROUP BY html HAVING count(*) >= 2
