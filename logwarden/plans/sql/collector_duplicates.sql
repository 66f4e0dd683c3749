-- Per source: rows, records, extra copies, repeated records and records whose copies differ.
WITH per_record AS (
    SELECT record_id, any_value(source) AS source, count(*) AS copies FROM access_lines GROUP BY record_id
), variants AS (
    SELECT record_id, count(*) AS n FROM (
        SELECT DISTINCT record_id, source, line_no, value, received_at FROM access_lines
    ) GROUP BY record_id
)
SELECT p.source, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
    CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
    CAST(count_if(copies > 1) AS BIGINT) AS repeated_records,
    CAST(count_if(v.n > 1) AS BIGINT) AS conflicting
FROM per_record p JOIN variants v USING (record_id)
GROUP BY p.source
