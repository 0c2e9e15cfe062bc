SELECT 'feed' AS source, f.ord, f.person_no, f.domain, f.full_name, f.title
FROM feed_decision_makers f JOIN employee_searches s ON s.ord = f.ord
WHERE s.results[f.person_no].job_level IN ('C-Team', 'VP', 'Director', 'Manager')
    AND f.domain IN (SELECT domain FROM complete_profile_companies WHERE searchable)
UNION ALL
SELECT 'export', ord, 1, domain, full_name, title
FROM (SELECT *, {{root_domain company_site}} AS domain FROM people_item_fields)
WHERE domain IN (SELECT domain FROM complete_profile_companies)
    AND seniority IN ('owner', 'founder', 'c_suite', 'vp', 'head', 'director', 'manager')
    AND regexp_matches(lower(title), 'founder|ceo|head of sales|vp sales|vp of sales|sales director|'
        || 'head of growth|vp growth|revops manager|revenue operations manager')
