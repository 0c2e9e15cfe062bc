SELECT row_number() OVER (ORDER BY lead_score DESC, ord) AS rank, priority_score, lead_score,
    company_name, domain, website, company_type, country, headcount, founded_year, last_funding_type,
    last_funding_amount, last_funding_date, company_linkedin_url, contact_name, contact_title,
    contact_seniority, contact_linkedin_url, email, email_status, hiring_signal, hiring_job_title,
    hiring_source, tech_stack_tier, tech_stack_tools, funding_intent, new_sales_hire_tier,
    new_sales_hire_role, linkedin_post_topic, linkedin_post_url,
    {{letter_tier priority_score}} AS lead_score_tier, qualification_notes
FROM (SELECT *, {{rescaled lead_score}} AS priority_score FROM scored_leads WHERE is_primary_contact)
