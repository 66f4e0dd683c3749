-- Per source and client summary rows raising at least one flag.
WITH s AS ({{daily_ip_summary}}),
f AS (
    SELECT *, concat_ws(',',
        CASE WHEN rpm >= 60 THEN 'HIGH_RPM' END,
        CASE WHEN pct_4xx >= 70 THEN 'SCANNER_LIKE' END,
        CASE WHEN pct_5xx >= 10 OR cnt_5xx >= 50 THEN 'SERVER_ERROR_FOCUS' END) AS flags
    FROM s
)
SELECT source, ip, flags, hits, rpm, pct_4xx, pct_5xx, cnt_5xx FROM f WHERE flags <> ''
