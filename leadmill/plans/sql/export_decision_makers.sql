WITH firsts AS (
    SELECT f.* FROM people_item_fields f JOIN provider_items USING (ord)
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(linkedin_url, provider_email, payload) ORDER BY ord) = 1
), rooted AS (SELECT *, {{root_domain company_site}} AS domain FROM firsts)
SELECT ord, company_id, domain, full_name, title, rooted.linkedin_url, provider_email,
    {{discovery_rank title}} AS seniority_rank,
    bool_or(seniority_rank = 1) OVER (PARTITION BY domain) AS has_vp_of_sales
FROM rooted JOIN complete_profile_companies USING (domain)
