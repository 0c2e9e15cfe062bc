WITH ranked AS (
    WITH contacts AS (SELECT * FROM emailed_contacts) SELECT * FROM ({{all_contacts_export}})
), fit AS (
    SELECT domain, headcount_min, headcount_max, revenue_bucket AS revenue_estimate, cb_rank,
        priority_score AS company_priority
    FROM company_master
)
SELECT row_no, ord, priority_score, lead_score, lead_score_tier, qualification_notes, company_name,
    domain, headcount, headcount_min, headcount_max, revenue_estimate, cb_rank, company_priority,
    has_sales_leader, contact_name, contact_title, contact_seniority, contact_linkedin_url, email,
    email_status, email_source, is_primary_contact
FROM ranked LEFT JOIN fit USING (domain)
