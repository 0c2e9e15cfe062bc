WITH stacked AS (
    SELECT 'registry' AS source, 'B2B SaaS' AS company_type, employee_range AS headcount_bucket,
        revenue_range AS revenue_bucket, industries AS industries_or_category,
        * EXCLUDE (company_type, scraped_at)
    FROM registry_raw
    UNION ALL BY NAME
    SELECT 'directory' AS source,
        CASE {{trim category}} WHEN 'digital-marketing' THEN 'Digital Marketing Agency'
            WHEN 'lead-generation' THEN 'Lead Generation Agency'
            WHEN 'sales-consulting' THEN 'Sales Consulting' END AS company_type,
        team_size AS headcount_bucket, tagline AS description, category AS industries_or_category,
        * EXCLUDE (scraped_at)
    FROM directory_raw
), trimmed AS (
    SELECT ord, {{clean COLUMNS(* EXCLUDE (ord))}} AS '\0',
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS decimal_number
    FROM stacked
)
SELECT source, ord, company_name, website, company_type, source_url, hq_country, hq_city, hq_region,
    hq_regions, hq_full_address, headcount_bucket, revenue_bucket, industries_or_category,
    primary_industry, description,
    try_cast(regexp_extract(founded_year, '(19|20)\d\d') AS INT) AS founded_year,
    linkedin_url, facebook_url, twitter_url, instagram_url, last_funding_type, last_funding_amount,
    last_funding_date, founders,
    try_cast(trunc(try_cast(regexp_extract(num_founders, decimal_number) AS DOUBLE)) AS INT)
        AS num_founders,
    cb_rank, growth_score_tier, operating_status, min_project_size, hourly_rate,
    try_cast(regexp_extract(rating, decimal_number) AS DOUBLE) AS rating,
    try_cast(trunc(try_cast(regexp_extract(review_count, decimal_number) AS DOUBLE)) AS INT)
        AS review_count
FROM trimmed
