SELECT * FROM email_enrichment
