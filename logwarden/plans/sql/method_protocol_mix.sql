-- Requests per source, method and protocol text.
WITH r AS ({{parsed_requests}})
SELECT source, method, protocol, CAST(count(*) AS BIGINT) AS requests FROM r GROUP BY 1, 2, 3
