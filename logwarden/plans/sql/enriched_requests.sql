-- Every valid request with the ASN and organisation of its client address.
WITH r AS ({{parsed_requests}}), l AS ({{asn_lookup}})
SELECT r.record_id, r.source, r.line_no, r.ip, r.ts, r.method, r.url, r.protocol, r.status, r.bytes, r.response_ms,
    l.asn, l.org
FROM r LEFT JOIN l ON r.ip = l.ip
