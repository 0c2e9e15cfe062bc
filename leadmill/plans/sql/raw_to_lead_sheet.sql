WITH looked_up AS (
    WITH contacts AS (SELECT * RENAME (contact_no AS ord) FROM qualified_contacts)
    SELECT * FROM ({{emailed_contacts}})
), sheet AS (
    WITH contacts AS (SELECT * FROM looked_up) SELECT * FROM ({{lead_sheet}})
)
SELECT ord AS contact_no, domain, company_name, has_sales_leader, contact_name, contact_title,
    contact_seniority, contact_linkedin_url, email, email_status, email_source, dm_source,
    is_primary_contact
FROM sheet
