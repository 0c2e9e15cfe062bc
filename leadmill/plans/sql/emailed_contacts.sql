SELECT c.* REPLACE (e.email AS email, e.email_status AS email_status)
FROM contacts c JOIN email_enrichment e ON e.ord = c.ord
