WITH candidates AS (
    SELECT d.ord, d.source_url, {{clean d.category}} AS category, c.country
    FROM directory_raw d JOIN company_countries c ON c.source = 'directory' AND c.ord = d.ord
    WHERE {{filled d.source_url}} AND {{filled d.category}} AND c.country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.source_url ORDER BY d.ord) = 1
), segments AS (
    SELECT category, country,
        CASE category WHEN 'digital-marketing' THEN 1600 WHEN 'lead-generation' THEN 1600
            WHEN 'sales-consulting' THEN 800
            ELSE 4000 // (SELECT count(DISTINCT category) FROM candidates) END AS target,
        count(*) OVER (PARTITION BY category) AS shares,
        row_number() OVER (PARTITION BY category ORDER BY min(ord)) AS turn
    FROM candidates GROUP BY category, country
)
SELECT ord, source_url, category, country, ((target + shares - turn) // shares)::INT AS quota,
    row_number() OVER (PARTITION BY category, country ORDER BY ord)::INT AS pick_no
FROM candidates JOIN segments USING (category, country)
QUALIFY pick_no <= quota
