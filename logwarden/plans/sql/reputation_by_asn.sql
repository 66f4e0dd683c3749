-- Clients per autonomous system and those that the feed lists.
WITH r AS ({{parsed_requests}}), f AS ({{clean_feed}}), a AS ({{asn_lookup}}),
t AS (SELECT ip, count(*) AS hits FROM r GROUP BY ip),
s AS (SELECT key_ip, max(score) AS score FROM f WHERE key_ip IS NOT NULL GROUP BY key_ip)
SELECT asn, org, count(*) AS traffic_ips, count(s.key_ip) AS listed_ips,
    CAST(coalesce(sum(hits) FILTER (s.key_ip IS NOT NULL), 0) AS BIGINT) AS listed_hits, max(score) AS max_score
FROM t JOIN a USING (ip) LEFT JOIN s ON s.key_ip = lower(t.ip) GROUP BY asn, org
