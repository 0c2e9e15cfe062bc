SELECT sources.source, count(s.ord) AS rows_in,
    count(*) FILTER (reject_reason = 'no_domain') AS no_domain,
    count(*) FILTER (reject_reason = 'country') AS bad_country,
    count(*) FILTER (reject_reason = 'headcount') AS bad_headcount,
    count(s.ord) FILTER (reject_reason IS NULL AND d.ord IS NULL) AS duplicates,
    count(d.ord) AS rows_out
FROM (VALUES ('registry'), ('directory')) sources (source)
    LEFT JOIN icp_screen s ON s.source = sources.source
    LEFT JOIN company_dedupe d ON d.source = s.source AND d.ord = s.ord
GROUP BY sources.source
