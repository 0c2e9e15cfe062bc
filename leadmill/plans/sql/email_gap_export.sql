SELECT row_number() OVER (ORDER BY lead_score DESC, ord) AS gap_no, ord, priority_score, lead_score,
    lead_score_tier, company_name, domain, website, contact_name, contact_title, contact_seniority,
    contact_linkedin_url, qualification_notes
FROM (SELECT * FROM all_contacts_export QUALIFY count(email) OVER (PARTITION BY domain) = 0)
WHERE is_primary_contact
