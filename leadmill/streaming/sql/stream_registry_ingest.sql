SELECT coalesce({{clean source_url}}, {{clean company_name}}) AS record_key, ord, company_name,
    source_url, website, scraped_at
FROM registry_raw WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY ord) = 1
