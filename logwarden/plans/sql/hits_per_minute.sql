-- Requests per source, client and clock minute.
WITH r AS ({{parsed_requests}})
SELECT source, ip, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS hits_per_min
FROM r GROUP BY 1, 2, 3
