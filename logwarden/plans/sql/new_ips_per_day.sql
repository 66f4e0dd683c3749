-- Per Seoul day: distinct active clients and clients first seen that day.
WITH r AS ({{parsed_requests}}),
active AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT ip) AS active_ips FROM r GROUP BY 1),
firsts AS (SELECT ip, CAST(min(ts) AS DATE) AS day FROM r GROUP BY ip),
new AS (SELECT day, count(*) AS new_ips FROM firsts GROUP BY day)
SELECT a.day, CAST(a.active_ips AS BIGINT) AS active_ips, CAST(coalesce(n.new_ips, 0) AS BIGINT) AS new_ips
FROM active a LEFT JOIN new n USING (day)
