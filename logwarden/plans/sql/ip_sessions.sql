-- Visits per client: a request over 30 minutes after the one before starts a new one.
WITH r AS ({{parsed_requests}}),
marked AS (
    SELECT ip, ts, url, status, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM r WINDOW w AS (PARTITION BY ip ORDER BY ts)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, count(DISTINCT url) AS distinct_urls,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors
FROM numbered GROUP BY ip, visit
