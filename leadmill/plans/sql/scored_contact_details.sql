SELECT s.ord, s.domain, s.contact_name, s.email, s.email_status, s.is_primary_contact,
    s.has_sales_leader, g.hiring_signal, f.job_count, g.hiring_job_title, g.linkedin_post_topic,
    g.linkedin_post_url, g.new_sales_hire_tier, g.new_sales_hire_name, g.tech_stack_tier,
    g.funding_intent, p.lead_score, p.qualification_notes
FROM lead_sheet s JOIN lead_signals g ON g.ord = s.ord JOIN lead_scores p ON p.ord = s.ord
    JOIN hiring_feed_signal f ON f.domain = s.domain
