SELECT source, ord, {{root_domain address}} AS domain
FROM (
    SELECT 'registry' AS source, ord, website AS address FROM registry_raw
    UNION ALL SELECT 'directory', ord, website FROM directory_raw
    UNION ALL SELECT 'email', ord, email_address FROM email_index
)
