SELECT DISTINCT lower({{trim email_domain}}) AS email_domain,
    lower({{trim company_domain}}) AS company_domain
FROM web_research r WHERE kind = 'alias' AND {{filled r.email_domain}} AND {{filled r.company_domain}}
