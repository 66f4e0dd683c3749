-- Weekly hits per client against the ISO week just before, found by dates.
WITH w AS ({{weekly_rollup_from_requests}}),
d AS (SELECT *, strptime(week || '-1', '%GW%V-%u')::DATE AS monday FROM w)
SELECT d.week, d.ip, d.hits_week, CAST(coalesce(p.hits_week, 0) AS BIGINT) AS prev_hits,
    CAST(d.hits_week - coalesce(p.hits_week, 0) AS BIGINT) AS delta,
    NOT EXISTS (SELECT 1 FROM d e WHERE e.ip = d.ip AND e.monday < d.monday) AS new_ip
FROM d LEFT JOIN d p ON p.ip = d.ip AND p.monday = d.monday - 7
