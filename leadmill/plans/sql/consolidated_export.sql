SELECT row_number() OVER (ORDER BY s.lead_score DESC, ord) AS rank, priority AS lead_score,
    {{heat_tier priority}} AS tier, company_name, domain, website, company_type, country, hq_city,
    hq_region, headcount, founded_year, last_funding_type, last_funding_amount, last_funding_date,
    company_linkedin_url, contact_name, contact_title, contact_seniority, contact_linkedin_url,
    hiring_signal, hiring_job_title, hiring_source, hiring_job_url, tech_stack_signal,
    tech_stack_tier, tech_stack_tools, funding_intent, new_sales_hire_signal, new_sales_hire_tier,
    new_sales_hire_role, linkedin_post_signal, linkedin_post_topic, linkedin_post_date,
    linkedin_post_url, qualification_notes, email, email_status
FROM (SELECT *, {{rescaled lead_score}} AS priority FROM scored_leads WHERE is_primary_contact) s
