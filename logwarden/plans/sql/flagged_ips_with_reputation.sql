-- Flagged clients of the weekly roll-up with their best feed score.
WITH w AS ({{weekly_rollup_from_requests}}), f AS ({{clean_feed}}),
s AS (SELECT key_ip, max(score) AS max_score, count(DISTINCT export) AS n FROM f GROUP BY key_ip)
SELECT week, ip, flags, hits_week, max_score, coalesce(n, 0) AS exports_listed
FROM w LEFT JOIN s ON s.key_ip = lower(w.ip) WHERE flags <> ''
