SELECT CASE WHEN grouping(m.company_type) = 1 THEN 'Total'
        ELSE coalesce(m.company_type, '(blank)') END AS company_type,
    count(*) FILTER (country = 'US') AS us, count(*) FILTER (country = 'UK') AS uk,
    count(*) FILTER (country = 'CA') AS ca, count(*) FILTER (country = 'AU') AS au, count(*) AS total
FROM company_master m GROUP BY ROLLUP (m.company_type)
