SELECT ord,
    nullif(COLUMNS(['company_name', 'website', 'hq_country', 'employee_range', 'description',
        'founded_year', 'last_funding_amount', 'founders']), '') AS '\0',
    NULL::VARCHAR AS notes, scraped_at
FROM registry_raw
