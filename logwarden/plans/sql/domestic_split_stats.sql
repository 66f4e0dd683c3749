-- Per source: valid requests, non-domestic ones and domestic ones (organisation names a keyword).
WITH e AS ({{enriched_requests}}),
f AS (
    SELECT source, coalesce(
        lower(org) LIKE '%korea telecom%' OR lower(org) LIKE '%kt%' OR lower(org) LIKE '%sk%'
        OR lower(org) LIKE '%sk broadband%' OR lower(org) LIKE '%sktelecom%' OR lower(org) LIKE '%lg%'
        OR lower(org) LIKE '%hanaro%' OR lower(org) LIKE '%boranet%' OR lower(org) LIKE '%kornet%', false) AS dom
    FROM e
)
SELECT source, CAST(count(*) AS BIGINT) AS before, CAST(count_if(NOT dom) AS BIGINT) AS after,
    CAST(count_if(dom) AS BIGINT) AS domestic
FROM f GROUP BY source
