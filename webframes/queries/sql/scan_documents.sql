SELECT url, redirect_from, html, status, error, crawl_round, fetched_at FROM crawl_docs
