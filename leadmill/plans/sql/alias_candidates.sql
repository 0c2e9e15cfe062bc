WITH refused AS (
    SELECT {{root_domain domain}} AS company_domain,
        email_status[length('other_domain:') + 1:] AS email_domain
    FROM email_enrichment WHERE email IS NULL AND email_status LIKE 'other_domain:_%'
    UNION ALL SELECT company_domain, email_domain FROM first_pass_email_checks WHERE outcome = 'rejected'
    UNION ALL SELECT company_domain, email_domain FROM recovered_email_checks WHERE outcome = 'rejected'
), pairs AS (
    SELECT company_domain, email_domain, count(*) AS refusals,
        count(*) OVER (PARTITION BY email_domain) AS companies_sharing
    FROM refused WHERE company_domain IS NOT NULL AND email_domain IS NOT NULL
    GROUP BY company_domain, email_domain
)
SELECT * FROM pairs ANTI JOIN domain_aliases USING (company_domain, email_domain)
