SELECT ord, domain, company_name, title, posted_day, url
FROM matched_adverts WHERE posted_day BETWEEN DATE '2026-08-12' AND DATE '2026-09-11'
