-- Per source: requests, those received over 1 h and 48 h after their instant, the largest delay
-- in whole seconds (truncated) and requests whose Seoul date differs from the date in the file name.
WITH r AS ({{parsed_requests}}),
rec AS (SELECT DISTINCT record_id, received_at FROM access_lines),
d AS (
    SELECT r.source, r.ts,
        epoch_us(rec.received_at) - epoch_us(timezone('Asia/Seoul', r.ts)) AS delay_us,
        try_strptime(right(regexp_replace(r.source, '[^0-9]', '', 'g'), 8), '%Y%m%d')::DATE AS file_day
    FROM r JOIN rec USING (record_id)
)
SELECT source, CAST(count(*) AS BIGINT) AS requests,
    CAST(count_if(delay_us > 3600000000) AS BIGINT) AS late_1h,
    CAST(count_if(delay_us > 172800000000) AS BIGINT) AS late_48h,
    CAST(trunc(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_s,
    CAST(count_if(CAST(ts AS DATE) IS DISTINCT FROM file_day) AS BIGINT) AS other_day
FROM d GROUP BY source
