SELECT CASE WHEN grouping(industries_or_category) = 1 THEN 'Total'
        ELSE coalesce(industries_or_category, '(blank)') END AS category,
    count(*) FILTER (country = 'US') AS us, count(*) FILTER (country = 'UK') AS uk,
    count(*) FILTER (country = 'CA') AS ca, count(*) FILTER (country = 'AU') AS au, count(*) AS total
FROM conformed_companies JOIN company_countries USING (source, ord)
WHERE source = 'directory' AND country IS NOT NULL
GROUP BY ROLLUP (industries_or_category)
