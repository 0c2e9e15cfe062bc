SELECT ord, company_name, domain, website, country, contact_name, contact_title, contact_seniority,
    contact_linkedin_url, is_primary_contact, hiring_signal, tech_stack_tier, funding_intent,
    qualification_notes
FROM scored_leads JOIN remaining_gaps USING (domain) WHERE NOT is_primary_contact
