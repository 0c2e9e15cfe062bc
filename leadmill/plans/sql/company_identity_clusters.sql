WITH RECURSIVE keyed AS (
    SELECT source, ord, 'domain:' || domain AS site, 'page:' || {{company_key linkedin_url}} AS page,
        coalesce(site, page, source || ord) AS node
    FROM icp_screen JOIN conformed_companies USING (source, ord)
), links AS (
    SELECT site AS here, page AS there FROM keyed UNION SELECT page, site FROM keyed
), reached AS (
    SELECT node, node AS other FROM keyed
    UNION SELECT node, there FROM reached JOIN links ON here = other WHERE there IS NOT NULL
)
SELECT source, ord, first(source) OVER members AS cluster_source,
    first(ord) OVER members AS cluster_ord, count(*) OVER (PARTITION BY label) AS cluster_size
FROM keyed JOIN (SELECT node, min(other) AS label FROM reached GROUP BY node) USING (node)
WINDOW members AS (PARTITION BY label ORDER BY source DESC, ord)
