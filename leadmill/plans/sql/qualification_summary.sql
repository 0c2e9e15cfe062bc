SELECT count(DISTINCT domain) AS companies_searched,
    count(DISTINCT domain) FILTER (company_qualified) AS companies_qualified,
    count(DISTINCT domain) FILTER (seniority_rank = 1) AS companies_with_leader,
    count(DISTINCT domain) FILTER (kept) AS companies_with_contact,
    count(*) AS people, count(*) FILTER (kept) AS contacts_kept,
    count(*) FILTER (company_qualified AND NOT is_contact) AS people_dropped,
    count(*) FILTER (kept AND seniority_rank = 1) AS rank_1,
    count(*) FILTER (kept AND seniority_rank = 2) AS rank_2,
    count(*) FILTER (kept AND seniority_rank = 3) AS rank_3
FROM (SELECT *, company_qualified AND is_contact AS kept FROM qualified_people)
