WITH eligible AS (
    SELECT * FROM lead_sheet JOIN profile_keys USING (ord)
    WHERE contains(lower(contact_linkedin_url), 'worknet.test/in') AND person_key IS NOT NULL
)
SELECT purpose, person_key, ord, domain, contact_name
FROM (
    SELECT 'posts' AS purpose, * FROM eligible WHERE is_primary_contact
    UNION ALL
    SELECT 'tenure', * FROM eligible WHERE {{leader_title contact_title}}
    QUALIFY row_number() OVER (PARTITION BY contact_linkedin_url ORDER BY ord) = 1
) QUALIFY row_number() OVER (PARTITION BY purpose, person_key ORDER BY ord DESC) = 1
