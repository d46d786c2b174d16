WITH a AS (
  SELECT url, max(fetched_at) AS last_try,
         max(fetched_at) FILTER (WHERE status = 200) AS last_ok
  FROM crawl_docs GROUP BY url
)
SELECT url, last_try, last_ok,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-26 00:00:00+00') - epoch_us(last_ok)) / 3600000000.0) AS BIGINT) AS age_hours
FROM a
