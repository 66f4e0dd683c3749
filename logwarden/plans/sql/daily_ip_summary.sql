-- Per source and client: hits, first/last time, 4xx/5xx counts and shares, minutes and rate.
WITH r AS ({{parsed_requests}}), agg AS (
    SELECT source, ip, CAST(count(*) AS BIGINT) AS hits, min(ts) AS first_seen, max(ts) AS last_seen,
        CAST(count_if(status BETWEEN 400 AND 499) AS BIGINT) AS cnt_4xx,
        CAST(count_if(status BETWEEN 500 AND 599) AS BIGINT) AS cnt_5xx
    FROM r GROUP BY source, ip
), rated AS (
    SELECT *, greatest(epoch(last_seen - first_seen) / 60.0, 1.0) AS dur_min FROM agg
)
SELECT source, ip, hits, first_seen, last_seen, cnt_4xx, cnt_5xx,
    round_even(100.0 * (cnt_4xx / hits) * 100, 0) / 100 AS pct_4xx,
    round_even(100.0 * (cnt_5xx / hits) * 100, 0) / 100 AS pct_5xx,
    dur_min,
    round_even(hits / dur_min * 100, 0) / 100 AS rpm
FROM rated
