-- Per export and key listed at least twice: rows, distinct scores and the score range.
WITH f AS ({{clean_feed}})
SELECT export, key_ip, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT score) AS BIGINT) AS distinct_scores,
    min(score) AS min_score, max(score) AS max_score
FROM f WHERE key_ip IS NOT NULL GROUP BY export, key_ip HAVING count(*) >= 2
