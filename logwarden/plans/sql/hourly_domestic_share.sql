-- Requests per hour from domestic ISPs (by keywords in the organisation) and from other networks.
WITH e AS ({{enriched_requests}}), f AS (
    SELECT ts::DATE AS day, CAST(hour(ts) AS INTEGER) AS hour, coalesce(lower(org) LIKE '%korea telecom%' OR lower(org) LIKE '%kt%' OR lower(org) LIKE '%sk%' OR lower(org) LIKE '%sk broadband%' OR lower(org) LIKE '%sktelecom%' OR lower(org) LIKE '%lg%' OR lower(org) LIKE '%hanaro%' OR lower(org) LIKE '%boranet%' OR lower(org) LIKE '%kornet%', false) AS dom FROM e
)
SELECT day, hour, count_if(dom)::BIGINT AS domestic, count_if(NOT dom)::BIGINT AS non_domestic,
    round_even(100.0 * (count_if(dom)::DOUBLE / count(*)) * 100, 0) / 100 AS domestic_pct
FROM f GROUP BY day, hour
