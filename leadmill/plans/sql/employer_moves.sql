WITH flows AS (
    SELECT email_status[length('other_domain:') + 1:] AS new_domain, domain, count(*) AS movers
    FROM email_enrichment WHERE email IS NULL AND email_status LIKE 'other_domain:_%' GROUP BY ALL
)
SELECT new_domain, sum(movers)::BIGINT AS contact_count, count(*) AS from_companies,
    first(domain ORDER BY movers DESC, domain) AS top_origin,
    new_domain IN (SELECT domain FROM contacts) AS is_lead_company
FROM flows GROUP BY new_domain
