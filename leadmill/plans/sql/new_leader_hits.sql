SELECT t.domain, r.ord, r.run_id,
    CASE WHEN months <= 6 THEN 'HIGH' ELSE 'MED' END AS new_sales_hire_tier,
    t.contact_name AS new_sales_hire_name, r.role AS new_sales_hire_role,
    r.start_text AS new_sales_hire_start, months
FROM role_tenure r JOIN profile_targets t ON t.person_key = r.person_key AND t.purpose = 'tenure'
WHERE months <= 12
