WITH leads AS (
    WITH contacts AS (SELECT * FROM emailed_contacts) SELECT * FROM ({{recovered_primary_leads}})
), scored AS (SELECT *, {{rescaled lead_score}} AS priority FROM ({{scores_of_leads}}))
SELECT row_number() OVER (ORDER BY scored.lead_score DESC, first_ord) AS rank, priority AS lead_score,
    {{heat_tier priority}} AS tier, domain, company_name, contact_name, contact_title,
    contact_seniority, hiring_signal, tech_stack_tier, funding_intent, new_sales_hire_tier,
    linkedin_post_topic, qualification_notes, email, email_status
FROM scored
