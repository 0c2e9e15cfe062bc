WITH rooted AS (
    SELECT ord, company_name, {{clean email}} AS address, {{root_domain email}} AS mail_at,
        {{root_domain domain}} AS works_at
    FROM found_people WHERE kind = 'round2'
), judged AS (
    SELECT *, CASE WHEN address IS NULL THEN 'not_found'
        WHEN mail_at = works_at OR email_domain IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS outcome
    FROM rooted LEFT JOIN domain_aliases ON email_domain = mail_at AND company_domain = works_at
)
SELECT ord, company_name, CASE WHEN outcome = 'accepted' THEN address END AS email,
    mail_at AS email_domain, works_at AS company_domain, outcome
FROM judged
