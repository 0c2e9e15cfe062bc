SELECT scope, count(lead_score) AS leads, count(*) FILTER (lead_score >= 70) AS at_least_70,
    count(*) FILTER (lead_score >= 50) AS at_least_50, count(*) FILTER (lead_score >= 30) AS at_least_30,
    count(email) FILTER (lead_score >= 50) AS emailed_50,
    min(lead_score) AS min_score, max(lead_score) AS max_score,
    count(*) FILTER (lead_score_tier = 'A+') AS tier_a_plus,
    count(*) FILTER (lead_score_tier = 'A') AS tier_a,
    count(*) FILTER (lead_score_tier = 'B') AS tier_b,
    count(*) FILTER (lead_score_tier = 'C') AS tier_c
FROM (
    SELECT 'contacts' AS scope, lead_score, lead_score_tier, email FROM all_contacts_export
    UNION ALL SELECT 'companies', lead_score, lead_score_tier, email FROM final_lead_export
    UNION ALL SELECT unnest(['contacts', 'companies']), NULL, NULL, NULL
) GROUP BY scope
