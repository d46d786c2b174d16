WITH src AS (SELECT DISTINCT url FROM link_records WHERE url IS NOT NULL),
f AS (SELECT DISTINCT unnest(outlinks) AS url FROM link_records),
fr AS (SELECT url FROM f WHERE url NOT IN (SELECT url FROM src)),
d AS (
  SELECT target AS url, count(DISTINCT url) AS inlinks
  FROM (SELECT url, unnest(list_distinct(outlinks)) AS target FROM link_records)
  GROUP BY target
)
SELECT fr.url, coalesce(d.inlinks, 0) AS inlinks,
       row_number() OVER (ORDER BY coalesce(d.inlinks, 0) DESC, fr.url) AS rank
FROM fr LEFT JOIN d USING (url)
