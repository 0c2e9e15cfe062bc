SELECT c.domain, r.*
FROM lead_companies c JOIN web_research r ON r.company_name = c.company_name
QUALIFY row_number() OVER (PARTITION BY c.domain, r.kind ORDER BY r.ord DESC) = 1
