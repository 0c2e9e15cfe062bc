WITH old_registry AS (SELECT * FROM registry_raw WHERE scraped_at < TIMESTAMP '2026-09-01'),
old_directory AS (SELECT * FROM directory_raw WHERE scraped_at < TIMESTAMP '2026-09-01'),
old_master AS (
    WITH registry_raw AS (SELECT * FROM old_registry), directory_raw AS (SELECT * FROM old_directory)
    SELECT * FROM ({{company_master}})
)
SELECT n.domain, n.company_id, o.company_id AS old_company_id, n.source, n.ord, n.priority_score,
    n.notes,
    CASE WHEN o.domain IS NULL THEN 'added'
        WHEN o.source <> n.source OR o.ord <> n.ord THEN 'replaced'
        WHEN o.notes IS DISTINCT FROM n.notes THEN 'noted'
        WHEN o.company_id <> n.company_id THEN 'renumbered' ELSE 'unchanged' END AS change
FROM company_master n LEFT JOIN old_master o ON o.domain = n.domain
