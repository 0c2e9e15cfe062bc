SELECT ord, kind, company_name
FROM web_research ANTI JOIN lead_companies USING (company_name)
WHERE kind IN ('hiring', 'keep', 'tools')
