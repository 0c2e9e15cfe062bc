WITH judged AS (SELECT domain, email AS address, outcome FROM first_pass_email_checks)
SELECT ord, l.domain, company_name, has_sales_leader, contact_name, contact_title, contact_seniority,
    contact_linkedin_url, CASE WHEN outcome = 'added' THEN address ELSE email END AS email,
    CASE WHEN outcome = 'added' THEN 'VALID (recovery)' ELSE email_status END AS email_status,
    CASE WHEN outcome = 'added' THEN 'recovery' ELSE email_source END AS email_source,
    dm_source, is_primary_contact, outcome
FROM lead_sheet l LEFT JOIN judged j ON j.domain = CASE WHEN is_primary_contact THEN l.domain END
