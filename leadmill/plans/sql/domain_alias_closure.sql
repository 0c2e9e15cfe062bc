WITH RECURSIVE paths (email_domain, company_domain, hops) USING KEY (email_domain, company_domain) AS (
    SELECT email_domain, company_domain, 1 FROM domain_aliases
    UNION ALL
    SELECT DISTINCT p.email_domain, step.company_domain, p.hops + 1
    FROM paths p JOIN domain_aliases step ON step.email_domain = p.company_domain
        ANTI JOIN recurring.paths known
            ON known.email_domain = p.email_domain AND known.company_domain = step.company_domain
)
SELECT * FROM paths WHERE email_domain <> company_domain
