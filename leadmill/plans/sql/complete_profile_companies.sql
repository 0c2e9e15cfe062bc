SELECT domain, company_no, company_id, company_name, website, linkedin_url, headcount_bucket,
    founded_year, company_type, country, priority_score,
    contains(lower(linkedin_url), 'worknet.test/company') AS searchable
FROM company_master
WHERE linkedin_url IS NOT NULL AND website IS NOT NULL AND headcount_bucket IS NOT NULL
    AND founded_year IS NOT NULL AND company_type IS NOT NULL AND country IS NOT NULL
