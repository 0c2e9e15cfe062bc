SELECT domain, first(company_name ORDER BY ord) AS company_name,
    count(*) FILTER (NOT is_primary_contact) AS alternate_count,
    string_agg(concat(contact_name, ' (', contact_title, ')'), '; ' ORDER BY ord)
        FILTER (NOT is_primary_contact) AS alternates
FROM lead_sheet JOIN remaining_gaps USING (domain) GROUP BY domain
