SELECT row_number() OVER (ORDER BY m.company_no NULLS LAST, p.domain, p.seniority_rank,
        p.source DESC, p.ord, p.person_no) AS contact_no,
    p.domain, p.company_name, p.website, p.company_type, p.country, m.hq_city, m.hq_region,
    p.headcount_bucket AS headcount, p.founded_year, m.industries_or_category AS industries,
    p.company_linkedin_url, m.last_funding_type, m.last_funding_amount, m.last_funding_date,
    p.full_name, p.title, p.person_linkedin_url, p.source AS dm_source, NULL::VARCHAR AS email,
    NULL::VARCHAR AS email_status
FROM qualified_people p LEFT JOIN company_master m ON m.company_id = p.company_id
WHERE company_qualified AND is_contact
