WITH results AS (
    SELECT c.domain, {{clean f.email}} AS address
    FROM lead_companies c JOIN found_people f ON f.company_name = c.company_name AND f.kind = 'round1'
    QUALIFY row_number() OVER (PARTITION BY c.domain ORDER BY f.ord DESC) = 1
), rooted AS (
    SELECT *, {{root_domain address}} AS mail_at, {{root_domain domain}} AS works_at FROM results
), judged AS (
    SELECT *, CASE WHEN address IS NULL THEN 'not_found'
        WHEN mail_at = works_at OR email_domain IS NOT NULL THEN 'added' ELSE 'rejected' END AS outcome
    FROM rooted LEFT JOIN domain_aliases ON email_domain = mail_at AND company_domain = works_at
)
SELECT domain, CASE WHEN outcome = 'added' THEN address END AS email, mail_at AS email_domain,
    works_at AS company_domain, outcome
FROM judged
