WITH kept AS (
    SELECT * FROM (
        SELECT 'feed' AS source, ord, person_no, domain, company_name, full_name, title, linkedin_url
        FROM feed_decision_makers
        UNION ALL
        SELECT 'export', ord, 1, domain, NULL, full_name, title, linkedin_url
        FROM export_decision_makers
    ) WHERE {{filled domain}}
    QUALIFY row_number() OVER (PARTITION BY domain, full_name ORDER BY source DESC, ord, person_no) = 1
), flags AS (
    WITH contacts AS (SELECT DISTINCT title AS ord, title FROM kept)
    SELECT * FROM ({{title_role_flags}})
)
SELECT k.source, k.ord, k.person_no, c.company_id,
    coalesce(k.company_name, c.company_name) AS company_name, k.domain, c.website, c.company_type,
    c.country, c.headcount_bucket, c.founded_year, c.linkedin_url AS company_linkedin_url,
    k.full_name, k.title, {{qualify_rank k.title}} AS seniority_rank, is_sales, excluded_vp_sales,
    is_contact, k.linkedin_url AS person_linkedin_url,
    bool_or(is_sales) OVER (PARTITION BY k.domain) AS company_qualified
FROM kept k JOIN flags ON flags.ord IS NOT DISTINCT FROM k.title
    LEFT JOIN complete_profile_companies c ON c.domain = k.domain
