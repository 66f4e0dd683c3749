-- Per source: distinct lines, lines matching the format, lines skipped and valid requests.
WITH lines AS (
    SELECT DISTINCT record_id, source, line_no, value FROM access_lines
), flags AS (
    SELECT source, regexp_matches(replace(value, chr(65533), ''),
        '([^\t\n\x0b\f\r\x{85}\p{Z}]+)[\t\n\x0b\f\r\x{85}\p{Z}]+\[([^\]]+)\][\t\n\x0b\f\r\x{85}\p{Z}]+"([A-Z]+)[\t\n\x0b\f\r\x{85}\p{Z}]+([^"]+?)[\t\n\x0b\f\r\x{85}\p{Z}]+([^"]+)"[\t\n\x0b\f\r\x{85}\p{Z}]+(\d{3})[\t\n\x0b\f\r\x{85}\p{Z}]+([^\t\n\x0b\f\r\x{85}\p{Z}]+)') AS matched
    FROM lines
), valid AS (
    SELECT source, count(*) AS n FROM ({{parsed_requests}}) GROUP BY source
)
SELECT f.source, CAST(count(*) AS BIGINT) AS total_lines, CAST(count_if(matched) AS BIGINT) AS parsed,
    CAST(count(*) - count_if(matched) AS BIGINT) AS skipped, CAST(coalesce(any_value(v.n), 0) AS BIGINT) AS valid
FROM flags f LEFT JOIN valid v ON f.source = v.source
GROUP BY f.source
