WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY source DESC, ord) AS place,
        CASE WHEN source = 'registry' THEN 'dup:registry'
            ELSE concat('dup:directory', '(' || industries_or_category || ')') END AS entry
    FROM icp_screen JOIN conformed_companies USING (source, ord) WHERE reject_reason IS NULL
)
SELECT domain, arg_min(source, place) AS source, arg_min(ord, place) AS ord,
    count(*) - 1 AS duplicate_count, string_agg(entry, '; ' ORDER BY place) FILTER (place > 1) AS notes
FROM placed GROUP BY domain
