WITH winners AS (
    SELECT c.domain, c.first_ord, w.*, (
        SELECT min(l.ord) FROM recovery_primary_merge l
        WHERE l.domain = c.domain AND CASE WHEN {{person_key w.contact_linkedin_url}} IS NULL
            THEN lower(l.email) = lower(w.email)
            ELSE {{person_key l.contact_linkedin_url}} = {{person_key w.contact_linkedin_url}} END
    ) AS match_ord
    FROM best_recovered_contacts w JOIN lead_companies c ON c.company_name = w.company_name
)
SELECT 'contacts' AS origin, l.* EXCLUDE (outcome) REPLACE (
        CASE WHEN l.ord = match_ord THEN w.email ELSE l.email END AS email,
        CASE WHEN l.ord = match_ord THEN 'VALID (recovery)' ELSE l.email_status END AS email_status,
        CASE WHEN l.ord = match_ord THEN 'recovery' ELSE l.email_source END AS email_source,
        CASE WHEN w.domain IS NULL THEN l.is_primary_contact
            ELSE l.ord IS NOT DISTINCT FROM match_ord END AS is_primary_contact),
    CASE WHEN l.ord = match_ord THEN 'updated'
        WHEN w.domain IS NOT NULL AND l.is_primary_contact THEN 'demoted' ELSE 'kept' END AS action
FROM recovery_primary_merge l LEFT JOIN winners w ON w.domain = l.domain
UNION ALL
SELECT 'recovery', w.ord, w.domain, l.company_name, l.has_sales_leader, w.contact_name,
    w.contact_title, w.contact_seniority, w.contact_linkedin_url, w.email, 'VALID (recovery)',
    'recovery', 'recovery', true, 'inserted'
FROM winners w JOIN recovery_primary_merge l ON l.ord = w.first_ord WHERE match_ord IS NULL
