WITH written AS (
    SELECT ord, domain, regexp_replace({{trim last_funding_date}}, '{{space}}+', ' ', 'g') AS text
    FROM contacts
)
SELECT ord, domain,
    CASE WHEN regexp_full_match(text, '([A-Za-z]+ (\d\d?, )?)?\d{4}|\d{4}-\d\d?-\d\d?')
        THEN date_diff('month',
            try_strptime(text, ['%b %d, %Y', '%B %d, %Y', '%Y-%m-%d', '%b %Y', '%Y']),
            DATE '2026-09-11')::INT END AS funding_recency_months,
    CASE WHEN funding_recency_months <= 12 THEN 'HIGH'
        WHEN funding_recency_months <= 24 THEN 'MED' END AS funding_intent
FROM written
