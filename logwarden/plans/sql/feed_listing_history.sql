-- Per reported key over all exports: rows, exports, first and last export, score range.
WITH f AS ({{clean_feed}})
SELECT key_ip, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT export) AS BIGINT) AS exports,
    min(export) AS first_export, max(export) AS last_export, min(score) AS min_score, max(score) AS max_score
FROM f WHERE key_ip IS NOT NULL GROUP BY key_ip
