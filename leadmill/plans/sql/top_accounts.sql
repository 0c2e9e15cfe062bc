SELECT row_number() OVER (ORDER BY lead_score DESC, is_primary_contact, ord)::INT AS rank, domain,
    ord, company_name, contact_name, is_primary_contact, lead_score, hiring_signal, tech_stack_tier,
    funding_intent, new_sales_hire_tier, linkedin_post_topic
FROM (
    SELECT * FROM scored_leads
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY lead_score DESC, is_primary_contact, ord) = 1
) QUALIFY rank <= 15
