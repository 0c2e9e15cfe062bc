WITH rooted AS (SELECT source, ord, {{root_domain website}} AS domain FROM conformed_companies)
SELECT source, ord, domain, country, headcount_min, headcount_max,
    CASE WHEN domain IS NULL THEN 'no_domain' WHEN country IS NULL THEN 'country'
        WHEN headcount_max >= 11 AND headcount_min <= 200 THEN NULL
        ELSE 'headcount' END AS reject_reason
FROM rooted JOIN company_countries USING (source, ord) JOIN company_size_ranges USING (source, ord)
