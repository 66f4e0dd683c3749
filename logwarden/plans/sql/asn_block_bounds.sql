-- Valid IPv4 blocks with their first and last address: bare address (/32), /prefix 0-32,
-- contiguous dotted netmask or its host mask; host bits cleared.
WITH parts AS (
    SELECT network, autonomous_system_number AS asn, autonomous_system_organization AS org,
        string_split(network, '/') AS p
    FROM asn_blocks
), pieces AS (
    SELECT network, asn, org, p[1] AS addr, CASE WHEN len(p) = 2 THEN p[2] END AS suffix, len(p) AS n_parts
    FROM parts
), valid_addr AS (
    SELECT *,
        regexp_full_match(addr, '(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}') AS addr_ok,
        regexp_full_match(coalesce(suffix, ''), '(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}') AS dotted
    FROM pieces WHERE n_parts <= 2
), nums AS (
    SELECT *,
        CASE WHEN addr_ok THEN CAST(split_part(addr, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(addr, '.', 2) AS BIGINT) * 65536
            + CAST(split_part(addr, '.', 3) AS BIGINT) * 256 + CAST(split_part(addr, '.', 4) AS BIGINT) END AS base,
        CASE WHEN dotted THEN CAST(split_part(suffix, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(suffix, '.', 2) AS BIGINT) * 65536
            + CAST(split_part(suffix, '.', 3) AS BIGINT) * 256 + CAST(split_part(suffix, '.', 4) AS BIGINT) END AS mask
    FROM valid_addr
), prefixed AS (
    SELECT *,
        CASE
            WHEN suffix IS NULL THEN 32
            WHEN regexp_full_match(suffix, '[0-9]+') THEN CASE WHEN TRY_CAST(suffix AS BIGINT) <= 32 THEN CAST(suffix AS INTEGER) END
            WHEN dotted AND ((4294967295 - mask) & (4294967295 - mask + 1)) = 0 THEN 32 - bit_count(4294967295 - mask)
            WHEN dotted AND (mask & (mask + 1)) = 0 THEN 32 - bit_count(mask)
        END AS prefix
    FROM nums
)
SELECT network, asn, org,
    base - base % (CAST(1 AS BIGINT) << (32 - prefix)) AS ip_start,
    base - base % (CAST(1 AS BIGINT) << (32 - prefix)) + (CAST(1 AS BIGINT) << (32 - prefix)) - 1 AS ip_end
FROM prefixed WHERE addr_ok AND prefix IS NOT NULL
