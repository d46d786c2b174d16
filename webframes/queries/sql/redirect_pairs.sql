SELECT redirect_from, url, count(*) AS fetches, min(crawl_round) AS first_round,
       max(crawl_round) AS last_round
FROM crawl_docs
WHERE redirect_from IS NOT NULL AND redirect_from <> url
GROUP BY redirect_from, url
