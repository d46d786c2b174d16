SELECT url, count(DISTINCT crawl_round) AS ok_rounds, count(DISTINCT html) AS versions,
       count(DISTINCT html) > 1 AS changed
FROM crawl_docs WHERE status = 200 AND html IS NOT NULL GROUP BY url
