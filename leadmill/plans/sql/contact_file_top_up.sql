WITH looked_up AS (
    WITH contacts AS (SELECT * EXCLUDE (origin, origin_ord, contact_status) FROM topped_up_contacts)
    SELECT * FROM ({{emailed_contacts}})
), sheet AS (
    WITH contacts AS (SELECT * FROM looked_up) SELECT * FROM ({{lead_sheet}})
)
SELECT t.origin, t.origin_ord AS ord, s.domain, s.company_name, s.company_type, s.country, s.headcount,
    s.company_linkedin_url, s.last_funding_date, has_sales_leader, contact_name, contact_title,
    contact_seniority, contact_linkedin_url, contact_status, s.email, s.email_status, email_source,
    s.dm_source, is_primary_contact
FROM sheet s JOIN topped_up_contacts t ON t.ord = s.ord
