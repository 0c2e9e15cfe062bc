WITH scored AS (
    SELECT *, (CASE WHEN headcount_min >= 11 AND headcount_max <= 200 THEN 2 ELSE 1 END
        + CASE WHEN revenue_min >= 500000 AND revenue_max <= 20000000 THEN 1 ELSE 0 END
        + CASE WHEN source = 'registry' AND last_funding_type IS NOT NULL THEN 1 ELSE 0 END
        + CASE WHEN source = 'directory' AND review_count >= 5 THEN 1 ELSE 0 END) AS priority_score
    FROM company_dedupe JOIN conformed_companies USING (source, ord)
        JOIN company_countries USING (source, ord) JOIN company_size_ranges USING (source, ord)
)
SELECT row_number() OVER (ORDER BY priority_score DESC, coalesce(review_count, 0) DESC, source DESC, ord)
        AS company_no,
    printf('c%04d', company_no) AS company_id, company_name, domain, website, company_type, source,
    ord, source_url, country, hq_city, hq_region, hq_regions, hq_full_address, headcount_bucket,
    headcount_min, headcount_max, revenue_bucket, revenue_min, revenue_max, industries_or_category,
    primary_industry, description, founded_year, linkedin_url, facebook_url, twitter_url,
    instagram_url, last_funding_type, last_funding_amount, last_funding_date, founders, num_founders,
    cb_rank, growth_score_tier, operating_status, min_project_size, hourly_rate, rating,
    review_count, priority_score, notes
FROM scored
