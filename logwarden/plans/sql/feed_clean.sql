-- Feed rows with outer white space stripped, the lower-cased key and decimal numbers (else null).
WITH s AS (
    SELECT split_part(export_file, '_', 1) AS export,
        regexp_replace(ipAddress, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS ip_address,
        regexp_replace(abuseConfidenceScore, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS score_t,
        regexp_replace(isPublic, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS is_public_t,
        regexp_replace(ipVersion, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS ip_version_t,
        regexp_replace(isWhitelisted, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS is_whitelisted_t,
        regexp_replace(isTor, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS is_tor_t,
        regexp_replace(totalReports, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS total_reports_t,
        regexp_replace(numDistinctUsers, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS num_distinct_users_t,
        regexp_replace(countryCode, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS country_code,
        regexp_replace(lastReportedAt, '^[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS last_reported_at
    FROM abuse_reports
)
SELECT export, ip_address, lower(ip_address) AS key_ip,
    CASE WHEN regexp_full_match(score_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(score_t AS DOUBLE) END AS score,
    CASE WHEN regexp_full_match(is_public_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(is_public_t AS DOUBLE) END AS is_public,
    CASE WHEN regexp_full_match(ip_version_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(ip_version_t AS DOUBLE) END AS ip_version,
    CASE WHEN regexp_full_match(is_whitelisted_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(is_whitelisted_t AS DOUBLE) END AS is_whitelisted,
    CASE WHEN regexp_full_match(is_tor_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(is_tor_t AS DOUBLE) END AS is_tor,
    CASE WHEN regexp_full_match(total_reports_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total_reports_t AS DOUBLE) END AS total_reports,
    CASE WHEN regexp_full_match(num_distinct_users_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(num_distinct_users_t AS DOUBLE) END AS num_distinct_users,
    country_code, last_reported_at
FROM s
