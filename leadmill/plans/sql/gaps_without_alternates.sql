SELECT domain, company_name FROM gap_alternate_lists WHERE alternate_count = 0
