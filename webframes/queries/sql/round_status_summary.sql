SELECT crawl_round, status, count(*) AS rows, count(DISTINCT url) AS urls,
       count(error) AS with_error
FROM crawl_docs GROUP BY crawl_round, status
