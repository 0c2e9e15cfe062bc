WITH old_registry AS (SELECT * FROM registry_raw WHERE scraped_at < TIMESTAMP '2026-09-01'),
old_directory AS (SELECT * FROM directory_raw WHERE scraped_at < TIMESTAMP '2026-09-01'),
old_searches AS (SELECT * FROM employee_searches WHERE searched_at < TIMESTAMP '2026-09-01'),
old_items AS (SELECT * FROM provider_items WHERE landed_at < TIMESTAMP '2026-09-01'),
old_adverts AS (SELECT * FROM job_postings WHERE landed_at < TIMESTAMP '2026-09-01'),
old_posts AS (SELECT * FROM profile_posts WHERE landed_at < TIMESTAMP '2026-09-01'),
old_list AS (
    WITH registry_raw AS (SELECT * FROM old_registry), directory_raw AS (SELECT * FROM old_directory),
        employee_searches AS (SELECT * FROM old_searches), provider_items AS (SELECT * FROM old_items),
        job_postings AS (SELECT * FROM old_adverts), profile_posts AS (SELECT * FROM old_posts)
    SELECT * FROM ({{raw_to_ranked_leads}})
)
SELECT domain,
    CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'dropped'
        WHEN n.contact_name IS DISTINCT FROM o.contact_name THEN 'contact'
        WHEN n.email IS DISTINCT FROM o.email THEN 'email'
        WHEN n.qualification_notes IS DISTINCT FROM o.qualification_notes THEN 'signals'
        WHEN n.lead_score <> o.lead_score THEN 'rescored'
        WHEN n.rank <> o.rank THEN 'moved' ELSE 'unchanged' END AS change,
    n.rank, o.rank AS old_rank, n.lead_score, o.lead_score AS old_lead_score,
    n.tier, o.tier AS old_tier, n.contact_name, o.contact_name AS old_contact_name,
    n.email, o.email AS old_email, n.qualification_notes, o.qualification_notes AS old_qualification_notes
FROM raw_to_ranked_leads n FULL JOIN old_list o USING (domain)
