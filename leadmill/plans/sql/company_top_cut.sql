SELECT company_no, company_id, company_name, domain, company_type, country, headcount_bucket,
    review_count, priority_score
FROM company_master WHERE company_no <= 180
