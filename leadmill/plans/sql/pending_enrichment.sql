SELECT 'employee_search' AS task, row_number() OVER (ORDER BY company_no) AS queue_no, domain,
    NULL::BIGINT AS ord
FROM complete_profile_companies ANTI JOIN feed_decision_makers USING (domain) WHERE searchable
UNION ALL
SELECT 'people_search', row_number() OVER (ORDER BY company_no), domain, NULL
FROM complete_profile_companies ANTI JOIN export_decision_makers USING (domain)
UNION ALL
SELECT 'email_lookup', row_number() OVER (ORDER BY ord), domain, ord
FROM contacts WHERE NOT {{filled email}}
UNION ALL
SELECT 'profile_fetch', row_number() OVER (ORDER BY ord), NULL, ord
FROM (
    SELECT ord, source_url, concat(linkedin_url, facebook_url, twitter_url, instagram_url,
        founded_year, hq_full_address) AS profile
    FROM directory_raw
) WHERE {{filled source_url}} AND NOT {{filled profile}}
