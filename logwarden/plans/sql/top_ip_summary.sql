-- Per source, the summary rows of the 30 busiest clients, ties by ip.
WITH s AS ({{daily_ip_summary}}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY hits DESC, ip ASC) AS rnk FROM s)
SELECT source, ip, hits, first_seen, last_seen, cnt_4xx, cnt_5xx, pct_4xx, pct_5xx, dur_min, rpm,
    CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 30
