SELECT domain, ord AS first_ord, {{stored company_name}} AS company_name,
    {{company_key company_linkedin_url}} AS company_key
FROM contacts QUALIFY row_number() OVER (PARTITION BY domain ORDER BY ord) = 1
