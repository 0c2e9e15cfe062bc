WITH gaps AS (SELECT * FROM scored_leads JOIN remaining_gaps USING (domain))
SELECT 'alternate contact' AS source, ord, company_name, domain, website, country, contact_name,
    contact_title, contact_linkedin_url, email, 'needs_waterfall' AS email_status, hiring_signal,
    tech_stack_tier, tech_stack_tools, funding_intent, qualification_notes
FROM gaps WHERE NOT is_primary_contact
UNION ALL
SELECT 'new founder/CEO', f.ord, g.company_name, g.domain, website, country, {{stored f.full_name}},
    {{stored f.title}}, {{stored f.person_linkedin_url}}, {{clean f.email}},
    CASE WHEN {{filled f.email}} THEN f.status ELSE 'needs_waterfall' END, hiring_signal,
    tech_stack_tier, tech_stack_tools, funding_intent, qualification_notes
FROM gaps g JOIN found_people f ON f.domain = g.domain WHERE is_primary_contact AND kind = 'new_person'
