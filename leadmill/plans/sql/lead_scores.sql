SELECT ord, domain, is_primary_contact, lead_score, qualification_notes FROM scored_leads
