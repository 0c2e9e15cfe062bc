WITH founders AS (
    SELECT * FROM (SELECT *, {{root_domain domain}} AS root FROM found_people WHERE kind = 'founder')
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY ord DESC) = 1
)
SELECT m.company_name, m.domain, website, country, headcount_bucket AS headcount, founded_year,
    last_funding_type, last_funding_amount, {{stored full_name}} AS full_name,
    {{stored title}} AS title, {{stored person_linkedin_url}} AS person_linkedin_url,
    CASE WHEN root IS NULL THEN 'no-match' ELSE {{stored status}} END AS contact_status,
    NULL::VARCHAR AS email, NULL::VARCHAR AS email_status
FROM company_master m LEFT JOIN founders f ON f.root = m.domain
WHERE m.domain IN (SELECT domain FROM complete_profile_companies EXCEPT SELECT domain FROM contacts)
