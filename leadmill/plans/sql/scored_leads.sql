WITH leads AS (SELECT * FROM lead_sheet JOIN lead_signals USING (ord, domain, is_primary_contact))
SELECT * FROM ({{scores_of_leads}})
