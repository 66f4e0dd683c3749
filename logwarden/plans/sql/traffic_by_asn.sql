-- Per Seoul day and autonomous system: requests, distinct clients and error counts.
WITH e AS ({{enriched_requests}})
SELECT CAST(ts AS DATE) AS day, asn, org, CAST(count(*) AS BIGINT) AS requests,
    CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips,
    CAST(count_if(status BETWEEN 400 AND 499) AS BIGINT) AS cnt_4xx,
    CAST(count_if(status BETWEEN 500 AND 599) AS BIGINT) AS cnt_5xx
FROM e GROUP BY 1, 2, 3
