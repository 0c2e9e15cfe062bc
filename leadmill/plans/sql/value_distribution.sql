SELECT dataset, field, coalesce({{clean raw}}, '(blank)') AS value, count(*) AS row_count
FROM (
    SELECT 'registry_raw' AS dataset, 'hq_country' AS field, hq_country AS raw FROM registry_raw
    UNION ALL SELECT 'registry_raw', 'employee_range', employee_range FROM registry_raw
    UNION ALL SELECT 'directory_raw', 'hq_country', hq_country FROM directory_raw
    UNION ALL SELECT 'directory_raw', 'category', category FROM directory_raw
    UNION ALL SELECT 'directory_raw', 'team_size', team_size FROM directory_raw
    UNION ALL SELECT 'company_master', 'priority_score', priority_score::VARCHAR FROM company_master
    UNION ALL SELECT 'contacts', 'email_status', email_status FROM contacts
    UNION ALL SELECT 'contacts', 'dm_source', dm_source FROM contacts
) GROUP BY ALL
