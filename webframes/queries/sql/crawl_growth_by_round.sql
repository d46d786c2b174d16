WITH firsts AS (SELECT url, min(crawl_round) AS r FROM crawl_docs GROUP BY url),
per AS (
  SELECT crawl_round, count(*) AS rows, count(DISTINCT url) AS urls,
         count(DISTINCT url) FILTER (WHERE status = 200) AS ok_urls
  FROM crawl_docs GROUP BY crawl_round
),
news AS (SELECT r AS crawl_round, count(*) AS new_urls FROM firsts GROUP BY r)
SELECT p.crawl_round, p.rows, p.urls, coalesce(n.new_urls, 0) AS new_urls, p.ok_urls,
       CAST(sum(coalesce(n.new_urls, 0)) OVER (ORDER BY p.crawl_round) AS BIGINT) AS total_urls
FROM per p LEFT JOIN news n USING (crawl_round)
