-- Client minutes with at least 60 requests over all sources.
WITH r AS ({{parsed_requests}})
SELECT ip, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS hits,
    CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM r GROUP BY 1, 2 HAVING count(*) >= 60
