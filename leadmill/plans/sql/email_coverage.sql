WITH people AS (
    SELECT 'stored' AS stage, domain, email, email_status FROM lead_sheet
    UNION ALL SELECT 'lookup', domain, email, email_status FROM email_enrichment
    UNION ALL SELECT 'round1', domain, email, email_status FROM recovery_primary_merge
    UNION ALL SELECT 'round2', domain, email, email_status FROM recovery_contact_upsert
), attempts AS (
    SELECT 'lookup' AS stage, CASE WHEN email IS NOT NULL THEN 'added'
        WHEN matched_by IS NULL THEN 'not_found' ELSE 'rejected' END AS outcome
    FROM email_enrichment WHERE matched_by IS DISTINCT FROM 'kept'
    UNION ALL SELECT 'round1', outcome FROM recovery_primary_merge
    UNION ALL SELECT 'round2', replace(outcome, 'accepted', 'added') FROM recovered_email_checks
    UNION ALL SELECT unnest(['stored', 'lookup', 'round1', 'round2']), NULL
)
SELECT stage, count(domain) AS contact_count, count(email) AS emailed_contacts,
    count(email) FILTER (email_status IN ('VALID', 'VALID (recovery)')) AS valid_contacts,
    count(DISTINCT domain) FILTER (email IS NOT NULL) AS emailed_companies,
    count(DISTINCT domain) - emailed_companies AS gap_companies,
    count(*) FILTER (outcome = 'added') AS added, count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'not_found') AS not_found
FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM attempts) GROUP BY stage
