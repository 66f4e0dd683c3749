-- Per Seoul day and client: requests, bytes and the largest single response.
WITH r AS ({{parsed_requests}})
SELECT CAST(ts AS DATE) AS day, ip, CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
    max(bytes) AS max_bytes
FROM r GROUP BY 1, 2
