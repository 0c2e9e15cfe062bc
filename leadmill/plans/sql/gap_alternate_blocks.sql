WITH placed AS (
    SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY ord) AS place,
        concat(contact_name, ' (', contact_title, ')') AS entry
    FROM lead_sheet JOIN remaining_gaps USING (domain) WHERE NOT is_primary_contact
)
SELECT domain, (place - 1) // 1000 + 1 AS block_no, count(*) AS entries,
    string_agg(entry, '; ' ORDER BY place) AS alternates
FROM placed GROUP BY ALL
