WITH placed AS (
    SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY source DESC, ord) AS place,
        CASE WHEN source = 'registry' THEN 'dup:registry'
            ELSE concat('dup:directory', '(' || industries_or_category || ')') END AS entry
    FROM icp_screen JOIN conformed_companies USING (source, ord) WHERE reject_reason IS NULL
)
SELECT domain, (place - 2) // 1000 + 1 AS block_no, count(*) AS entries, string_agg(entry, '; ' ORDER BY place) AS notes
FROM placed WHERE place > 1 GROUP BY ALL
