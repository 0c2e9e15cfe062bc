WITH contacts AS (SELECT * RENAME (contact_no AS ord) FROM qualified_contacts)
SELECT * FROM ({{contacts_to_ranked_leads}})
