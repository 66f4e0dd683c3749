-- URLs that answered scanning addresses with a 2xx status.
WITH r AS ({{parsed_requests}}), f AS ({{daily_threat_flags}})
SELECT source, ip, url, count(*) AS hits, min(ts) AS first_seen, max(ts) AS last_seen, CAST(sum(bytes) AS BIGINT) AS bytes
FROM r SEMI JOIN (SELECT source, ip FROM f WHERE flags LIKE '%SCANNER_LIKE%') USING (source, ip)
WHERE status BETWEEN 200 AND 299 GROUP BY source, ip, url
