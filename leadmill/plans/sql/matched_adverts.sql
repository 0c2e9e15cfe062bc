SELECT DISTINCT j.ord, c.domain, c.company_name, j.title, {{day j.posted_date}} AS posted_day,
    {{stored j.url}} AS url, j.landed_at,
    regexp_matches(lower(j.title),
        'sdr|bdr|outbound|sales development|business development representative') AS is_core
FROM job_postings j JOIN (
    SELECT * FROM lead_companies
    QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY first_ord DESC) = 1
) c ON c.company_key = {{company_key j.company_url}}
WHERE regexp_matches(lower(j.title),
    'sales development representative|business development representative|sdr|bdr|outbound|growth|gtm|go to market')
