-- The 100 URLs most often answered with 404.
WITH r AS ({{parsed_requests}}), t AS (
    SELECT url, count(*) AS n404, count(DISTINCT ip) AS ips FROM r WHERE status = 404 GROUP BY url
)
SELECT url, n404, ips, CAST(row_number() OVER (ORDER BY n404 DESC, url) AS INTEGER) AS rank FROM t ORDER BY rank LIMIT 100
