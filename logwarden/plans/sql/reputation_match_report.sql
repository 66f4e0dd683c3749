-- Per export: feed rows, traffic summary rows, matched rows and unmatched rows on each side.
WITH f AS ({{clean_feed}}), r AS ({{parsed_requests}}),
t AS (SELECT ip, lower(ip) AS key FROM r GROUP BY ip),
exports AS (SELECT DISTINCT export FROM f),
m AS (
    SELECT e.export,
        (SELECT count(*) FROM f WHERE f.export = e.export) AS abuse_rows,
        (SELECT count(*) FROM t) AS all_rows,
        (SELECT count(*) FROM f JOIN t ON f.key_ip = t.key WHERE f.export = e.export) AS matched_rows,
        (SELECT count(*) FROM f WHERE f.export = e.export AND (f.key_ip IS NULL OR f.key_ip NOT IN (SELECT key FROM t))) AS left_only_rows,
        (SELECT count(*) FROM t WHERE t.key NOT IN (SELECT key_ip FROM f WHERE f.export = e.export AND key_ip IS NOT NULL)) AS right_only_rows
    FROM exports e
)
SELECT export, metric, CAST(value AS BIGINT) AS value FROM m
UNPIVOT (value FOR metric IN (abuse_rows, all_rows, matched_rows, left_only_rows, right_only_rows))
