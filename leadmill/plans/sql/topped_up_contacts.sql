WITH listed AS (
    SELECT *, 'contacts' AS origin, 1 AS turn FROM contacts
    UNION ALL BY NAME
    SELECT * RENAME (contact_no AS ord), 'qualified' AS origin, 2 AS turn FROM qualified_contacts q
    WHERE NOT EXISTS (
        SELECT 1 FROM contacts c WHERE c.domain = q.domain AND (c.full_name IS NOT DISTINCT FROM q.full_name
            OR {{person_key c.person_linkedin_url}} = {{person_key q.person_linkedin_url}}))
), researched AS (
    SELECT root, max(ord) AS ord
    FROM (SELECT ord, {{root_domain domain}} AS root FROM found_people WHERE kind = 'founder') GROUP BY root
), grown AS (
    SELECT * FROM listed
    UNION ALL BY NAME
    SELECT r.ord, e.domain, m.company_name, m.website, m.company_type, m.country, m.hq_city, m.hq_region,
        m.headcount_bucket AS headcount, m.founded_year, m.industries_or_category AS industries,
        m.linkedin_url AS company_linkedin_url, m.last_funding_type, m.last_funding_amount,
        m.last_funding_date, e.full_name, e.title, e.person_linkedin_url, 'founder' AS dm_source,
        e.contact_status, 'founder' AS origin, 3 AS turn
    FROM expansion_contacts e JOIN company_master m ON m.domain = e.domain JOIN researched r ON r.root = e.domain
    WHERE e.full_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM listed l WHERE l.domain = e.domain AND (l.full_name = e.full_name
            OR {{person_key l.person_linkedin_url}} = {{person_key e.person_linkedin_url}}))
)
SELECT row_number() OVER (ORDER BY turn, grown.ord) AS ord, * EXCLUDE (turn, ord), grown.ord AS origin_ord FROM grown
