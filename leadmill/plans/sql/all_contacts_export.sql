SELECT row_number() OVER (ORDER BY priority_score DESC, is_primary_contact, lead_score DESC, ord)
        AS row_no,
    ord, priority_score, lead_score, {{letter_tier priority_score}} AS lead_score_tier,
    qualification_notes, company_name, domain, website, company_type, country, hq_city, hq_region,
    headcount, founded_year, industries, company_linkedin_url, last_funding_type,
    last_funding_amount, last_funding_date, has_sales_leader, contact_name, contact_title,
    contact_seniority, contact_linkedin_url, email, email_status, email_source, is_primary_contact,
    dm_source, hiring_signal, hiring_job_title, hiring_source, hiring_job_url, tech_stack_signal,
    tech_stack_tier, tech_stack_tools, funding_intent, funding_recency_months, new_sales_hire_signal,
    new_sales_hire_tier, new_sales_hire_role, new_sales_hire_start, linkedin_post_signal,
    linkedin_post_topic, linkedin_post_date, linkedin_post_url, linkedin_post_snippet
FROM (SELECT *, {{rescaled lead_score}} AS priority_score FROM scored_leads)
