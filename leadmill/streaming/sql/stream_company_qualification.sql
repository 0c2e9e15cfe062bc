SELECT domain, count(*) AS people, count(*) FILTER (is_sales) AS sales_people,
    count(*) FILTER (company_qualified AND is_contact) AS contact_count, company_qualified
FROM qualified_people GROUP BY domain, company_qualified
