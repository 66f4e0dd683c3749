-- Each distinct client address resolved by the nearest block starting at or below it
-- (narrowest block, then highest ASN, then greatest organisation among equal starts),
-- kept only if the address is at or below that block's end.
WITH r AS ({{parsed_requests}}), b AS ({{asn_block_bounds}}),
winners AS (
    SELECT ip_start, ip_end, asn, org FROM (
        SELECT *, row_number() OVER (PARTITION BY ip_start ORDER BY ip_end ASC, asn DESC NULLS LAST, org DESC NULLS LAST) AS rn
        FROM b
    ) WHERE rn = 1
), ips AS (
    SELECT DISTINCT ip,
        CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}')
            THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
    FROM r
)
SELECT i.ip, CASE WHEN i.n <= w.ip_end THEN w.asn END AS asn, CASE WHEN i.n <= w.ip_end THEN w.org END AS org
FROM ips i ASOF LEFT JOIN winners w ON i.n >= w.ip_start
