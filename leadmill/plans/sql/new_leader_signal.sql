SELECT domain, months IS NOT NULL AS new_sales_hire_signal, new_sales_hire_tier, new_sales_hire_name,
    new_sales_hire_role, new_sales_hire_start, months
FROM lead_companies LEFT JOIN new_leader_hits USING (domain)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY months, ord) = 1
