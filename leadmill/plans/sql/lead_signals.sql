SELECT ord, domain, is_primary_contact, hiring_signal, hiring_job_title, hiring_job_url, hiring_date,
    hiring_source, linkedin_post_signal, linkedin_post_topic, linkedin_post_date, linkedin_post_url,
    linkedin_post_snippet, new_sales_hire_signal, new_sales_hire_tier, new_sales_hire_name,
    new_sales_hire_role, new_sales_hire_start, tech_stack_signal, tech_stack_tools, tech_stack_tier,
    funding_recency_months, funding_intent
FROM lead_sheet JOIN funding_signal USING (ord, domain) JOIN hiring_signal_merge USING (domain)
    JOIN post_signal USING (domain) JOIN new_leader_signal USING (domain)
    JOIN tech_stack_signal USING (domain)
