-- Organisations of the ASN table, domestic by keyword or not.
SELECT org, lower(org) LIKE '%korea telecom%' OR lower(org) LIKE '%kt%' OR lower(org) LIKE '%sk%' OR lower(org) LIKE '%sk broadband%' OR lower(org) LIKE '%sktelecom%' OR lower(org) LIKE '%lg%' OR lower(org) LIKE '%hanaro%' OR lower(org) LIKE '%boranet%' OR lower(org) LIKE '%kornet%' AS is_domestic, count(*) AS n_rows
FROM (SELECT autonomous_system_organization AS org FROM asn_blocks) WHERE org IS NOT NULL GROUP BY org
