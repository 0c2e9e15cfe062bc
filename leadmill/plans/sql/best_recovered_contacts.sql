WITH accepted AS (
    SELECT c.company_name, ord, c.email, full_name, title, person_linkedin_url, CASE
        WHEN regexp_matches(lower(title), 'founder|ceo|chief executive|president') THEN 1
        WHEN regexp_matches(lower(title), 'chief revenue|{{word cro}}|vp|director of sales|'
            || 'head of sales|head of revenue|head of growth|head of business') THEN 2
        WHEN regexp_matches(lower(title), 'sales|growth|business development|revenue|{{word bdr|sdr}}')
            THEN 3
        ELSE 4 END AS preference
    FROM recovered_email_checks c JOIN found_people USING (ord)
    WHERE outcome = 'accepted' AND {{filled c.company_name}}
)
SELECT company_name, ord, {{stored full_name}} AS contact_name, {{stored title}} AS contact_title,
    ['Founder/CEO', 'Sales Leader', 'Sales/Growth', 'Other'][preference] AS contact_seniority,
    {{stored person_linkedin_url}} AS contact_linkedin_url, email
FROM accepted QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY preference, ord) = 1
