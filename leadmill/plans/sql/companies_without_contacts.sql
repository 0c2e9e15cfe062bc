SELECT domain, any_value(company_id) AS company_id, count(*) AS people,
    count(*) FILTER (excluded_vp_sales) AS excluded_vps
FROM qualified_people WHERE company_qualified GROUP BY domain HAVING NOT bool_or(is_contact)
