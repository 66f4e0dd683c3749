-- Per client: busiest minute count, its earliest minute, active minutes and hits.
WITH r AS ({{parsed_requests}}),
m AS (SELECT ip, date_trunc('minute', ts) AS minute, count(*) AS hits FROM r GROUP BY 1, 2),
p AS (SELECT ip, max(hits) AS peak_hits, count(*) AS active_minutes, sum(hits) AS hits FROM m GROUP BY ip)
SELECT p.ip, CAST(p.peak_hits AS BIGINT) AS peak_hits,
    (SELECT min(m.minute) FROM m WHERE m.ip = p.ip AND m.hits = p.peak_hits) AS peak_minute,
    CAST(p.active_minutes AS BIGINT) AS active_minutes, CAST(p.hits AS BIGINT) AS hits
FROM p
