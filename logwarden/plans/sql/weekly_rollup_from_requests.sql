-- Daily per-(source, ip) summaries rolled up per ISO week of the file date, sum mode, with flags.
WITH r AS ({{parsed_requests}}), daily AS (
    SELECT source, ip, count(*) AS hits, min(ts) AS first_seen, max(ts) AS last_seen,
        count_if(status BETWEEN 400 AND 499) AS cnt_4xx, count_if(status BETWEEN 500 AND 599) AS cnt_5xx,
        greatest(epoch(max(ts) - min(ts)) / 60.0, 1.0) AS dur_min,
        try_strptime(right(regexp_replace(source, '[^0-9]', '', 'g'), 8), '%Y%m%d')::DATE AS file_date
    FROM r GROUP BY source, ip
), weekly AS (
    SELECT strftime(file_date, '%GW%V') AS week, ip, CAST(sum(hits) AS BIGINT) AS hits_week,
        CAST(sum(cnt_4xx) AS BIGINT) AS cnt_4xx_week, CAST(sum(cnt_5xx) AS BIGINT) AS cnt_5xx_week,
        min(first_seen) AS first_seen_week, max(last_seen) AS last_seen_week,
        CAST(count(DISTINCT file_date) AS BIGINT) AS days_active,
        CAST(sum(CAST(dur_min AS DECIMAL(38, 18))) AS DOUBLE) AS dur_min_week
    FROM daily GROUP BY 1, 2
), rated AS (
    SELECT *,
        CASE WHEN hits_week = 0 AND cnt_4xx_week = 0 THEN 0.0 WHEN hits_week = 0 THEN 'inf'::DOUBLE
            ELSE round_even((100 * cnt_4xx_week) / hits_week * 100, 0) / 100 END AS pct_4xx_week,
        CASE WHEN hits_week = 0 AND cnt_5xx_week = 0 THEN 0.0 WHEN hits_week = 0 THEN 'inf'::DOUBLE
            ELSE round_even((100 * cnt_5xx_week) / hits_week * 100, 0) / 100 END AS pct_5xx_week,
        CASE WHEN dur_min_week = 0 AND hits_week = 0 THEN NULL WHEN dur_min_week = 0 THEN 'inf'::DOUBLE
            ELSE round_even(hits_week / dur_min_week * 100, 0) / 100 END AS rpm_week
    FROM weekly
)
SELECT week, ip, hits_week, cnt_4xx_week, cnt_5xx_week, pct_4xx_week, pct_5xx_week, first_seen_week,
    last_seen_week, days_active, dur_min_week, rpm_week,
    concat_ws(',',
        CASE WHEN rpm_week >= 60 THEN 'HIGH_RPM' END,
        CASE WHEN pct_4xx_week >= 70 THEN 'SCANNER_LIKE' END,
        CASE WHEN pct_5xx_week >= 10 OR cnt_5xx_week >= 50 THEN 'SERVER_ERROR_FOCUS' END) AS flags
FROM rated
