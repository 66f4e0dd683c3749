-- Listings that an export added, removed or rescored against the export before it.
WITH listing AS (
    SELECT export, key_ip, max(score) AS score FROM ({{clean_feed}}) WHERE key_ip IS NOT NULL GROUP BY export, key_ip
), exports AS (
    SELECT export, lag(export) OVER (ORDER BY export) AS before FROM (SELECT DISTINCT export FROM listing)
), keys AS (
    SELECT DISTINCT e.export, e.before, l.key_ip FROM exports e JOIN listing l ON l.export IN (e.export, e.before)
    WHERE e.before IS NOT NULL
)
SELECT k.export, k.key_ip,
    CASE WHEN o.key_ip IS NULL THEN 'added' WHEN n.key_ip IS NULL THEN 'removed' ELSE 'rescored' END AS change,
    o.score AS old_score, n.score AS new_score
FROM keys k
LEFT JOIN listing o ON o.export = k.before AND o.key_ip = k.key_ip
LEFT JOIN listing n ON n.export = k.export AND n.key_ip = k.key_ip
WHERE o.key_ip IS NULL OR n.key_ip IS NULL OR o.score IS DISTINCT FROM n.score
