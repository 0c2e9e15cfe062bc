SELECT u.*, c.first_ord, l.last_funding_type, s.* EXCLUDE (ord, domain, is_primary_contact)
FROM recovery_contact_upsert u JOIN lead_companies c ON c.domain = u.domain
    JOIN lead_signals s ON s.ord = CASE u.origin WHEN 'contacts' THEN u.ord ELSE c.first_ord END
    JOIN lead_sheet l ON l.ord = s.ord
WHERE u.is_primary_contact
