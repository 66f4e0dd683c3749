-- Hourly request counts by status class over all sources.
WITH r AS ({{parsed_requests}})
SELECT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total,
    CAST(count_if(status BETWEEN 200 AND 299) AS BIGINT) AS s2xx,
    CAST(count_if(status BETWEEN 300 AND 399) AS BIGINT) AS s3xx,
    CAST(count_if(status BETWEEN 400 AND 499) AS BIGINT) AS s4xx,
    CAST(count_if(status BETWEEN 500 AND 599) AS BIGINT) AS s5xx,
    CAST(count_if(status NOT BETWEEN 200 AND 599 OR status IS NULL) AS BIGINT) AS other
FROM r GROUP BY 1, 2
