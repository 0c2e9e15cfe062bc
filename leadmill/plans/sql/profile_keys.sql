SELECT ord, {{company_key company_linkedin_url}} AS company_key,
    {{person_key person_linkedin_url}} AS person_key
FROM contacts
