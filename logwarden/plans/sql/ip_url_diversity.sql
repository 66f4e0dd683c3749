-- Per client: hits, distinct URLs, distinct URLs answered 4xx and the 4xx share.
WITH r AS ({{parsed_requests}})
SELECT ip, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls,
    CAST(count(DISTINCT CASE WHEN status BETWEEN 400 AND 499 THEN url END) AS BIGINT) AS error_urls,
    round_even(100.0 * (count_if(status BETWEEN 400 AND 499) / count(*)) * 100, 0) / 100 AS error_pct
FROM r GROUP BY ip
