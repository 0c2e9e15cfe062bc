WITH looked_up AS (
    WITH contacts AS (SELECT * RENAME (contact_no AS ord) FROM qualified_contacts)
    SELECT * FROM ({{email_enrichment}})
)
SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count, count(DISTINCT domain) AS company_count
FROM icp_screen
UNION ALL SELECT 2, 'clean', count(*), count(DISTINCT domain) FROM company_master
UNION ALL SELECT 3, 'complete', count(*), count(DISTINCT domain) FROM complete_profile_companies
UNION ALL SELECT 4, 'searched', count(*), count(DISTINCT domain) FROM qualified_people
UNION ALL SELECT 5, 'qualified', count(*), count(DISTINCT domain)
    FROM qualified_people WHERE company_qualified
UNION ALL SELECT 6, 'contacts', count(*), count(DISTINCT domain) FROM qualified_contacts
UNION ALL SELECT 7, 'emailed', count(*), count(DISTINCT domain) FROM looked_up WHERE email IS NOT NULL
