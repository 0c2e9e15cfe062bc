WITH cells AS (
    SELECT 'registry_raw' AS dataset, 'website' AS field, list(website) AS texts FROM registry_raw
    UNION ALL SELECT 'registry_raw', 'linkedin_url', list(linkedin_url) FROM registry_raw
    UNION ALL SELECT 'directory_raw', 'website', list(website) FROM directory_raw
    UNION ALL SELECT 'directory_raw', 'linkedin_url', list(linkedin_url) FROM directory_raw
    UNION ALL SELECT 'company_master', 'linkedin_url', list(linkedin_url) FROM company_master
    UNION ALL SELECT 'contacts', 'person_linkedin_url', list(person_linkedin_url) FROM contacts
    UNION ALL SELECT 'contacts', 'email', list(email) FROM contacts
)
SELECT dataset, field, coalesce(len(texts), 0) AS total_rows,
    coalesce(len(list_filter(texts, lambda text: {{filled text}})), 0) AS filled_rows,
    100 * filled_rows / nullif(total_rows, 0) AS filled_pct
FROM cells
