WITH tidy AS (
    SELECT ord, domain, founded_year,
        {{stored COLUMNS(* EXCLUDE (ord, domain, founded_year))}} AS '\0'
    FROM contacts
)
SELECT ord, domain, company_name, website, company_type, country, hq_city, hq_region, headcount,
    founded_year, industries, company_linkedin_url, last_funding_type, last_funding_amount,
    last_funding_date, bool_or(qualify_rank = 1) OVER (PARTITION BY domain) AS has_sales_leader,
    full_name AS contact_name, title AS contact_title, seniority AS contact_seniority,
    person_linkedin_url AS contact_linkedin_url, {{trim tidy.email}} AS email,
    CASE WHEN tidy.email IS NOT NULL THEN email_status END AS email_status,
    CASE WHEN tidy.email IS NOT NULL THEN 'index' END AS email_source, dm_source,
    row_number() OVER (PARTITION BY domain ORDER BY tidy.email IS NULL, qualify_rank, ord) = 1
        AS is_primary_contact
FROM tidy JOIN title_seniority USING (ord)
