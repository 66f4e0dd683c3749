-- Typed requests: distinct records whose cleaned line matches the log format and has a valid time.
-- [\t\n\x0b\f\r\x{85}\p{Z}] is the Unicode white-space class (RE2's \s is ASCII only).
WITH lines AS (
    SELECT DISTINCT record_id, source, line_no, value FROM access_lines
), clean AS (
    SELECT record_id, source, line_no, replace(value, chr(65533), '') AS v FROM lines
), pat AS (
    SELECT '([^\t\n\x0b\f\r\x{85}\p{Z}]+)[\t\n\x0b\f\r\x{85}\p{Z}]+\[([^\]]+)\][\t\n\x0b\f\r\x{85}\p{Z}]+"([A-Z]+)[\t\n\x0b\f\r\x{85}\p{Z}]+([^"]+?)[\t\n\x0b\f\r\x{85}\p{Z}]+([^"]+)"[\t\n\x0b\f\r\x{85}\p{Z}]+(\d{3})[\t\n\x0b\f\r\x{85}\p{Z}]+([^\t\n\x0b\f\r\x{85}\p{Z}]+)(?:[\t\n\x0b\f\r\x{85}\p{Z}]+([^\t\n\x0b\f\r\x{85}\p{Z}]+))?' AS p
), groups AS (
    SELECT record_id, source, line_no,
        regexp_matches(v, p) AS matched,
        regexp_extract(v, p, 1) AS g1, regexp_extract(v, p, 2) AS g2, regexp_extract(v, p, 3) AS g3,
        regexp_extract(v, p, 4) AS g4, regexp_extract(v, p, 5) AS g5, regexp_extract(v, p, 6) AS g6,
        regexp_extract(v, p, 7) AS g7, regexp_extract(v, p, 8) AS g8
    FROM clean, pat
), typed AS (
    SELECT *, timezone('Asia/Seoul', try_strptime(g2, '%d/%b/%Y:%H:%M:%S %z')) AS ts FROM groups
)
SELECT record_id, source, line_no, g1 AS ip, ts, g3 AS method, g4 AS url, g5 AS protocol,
    CAST(g6 AS INTEGER) AS status,
    CASE WHEN regexp_full_match(g7, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(g7 AS BIGINT), 0) ELSE 0 END AS bytes,
    CASE WHEN regexp_full_match(g8, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(trunc(CAST(g8 AS DOUBLE)) AS BIGINT) END AS response_ms
FROM typed
WHERE matched AND ts IS NOT NULL AND regexp_full_match(g2, '\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}')
