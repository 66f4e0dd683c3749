-- Flagged clients and their hits per week and flag; NONE stands for clients without a flag.
WITH w AS ({{weekly_rollup_from_requests}}), names(flag) AS (VALUES ('HIGH_RPM'), ('SCANNER_LIKE'), ('SERVER_ERROR_FOCUS'), ('NONE'))
SELECT week, flag,
    count(*) FILTER (CASE WHEN flag = 'NONE' THEN flags = '' ELSE contains(flags, flag) END) AS ips,
    CAST(coalesce(sum(hits_week) FILTER (CASE WHEN flag = 'NONE' THEN flags = '' ELSE contains(flags, flag) END), 0) AS BIGINT) AS hits
FROM w, names GROUP BY week, flag
