WITH primaries AS (SELECT * FROM lead_signals WHERE is_primary_contact)
SELECT signal, count(*) FILTER (flag) AS companies, count(*) FILTER (tier = 'HIGH') AS high,
    count(*) FILTER (tier = 'MED') AS med
FROM (
    SELECT unnest(['hiring', 'post', 'new_leader', 'tech_stack', 'funding', 'any']) AS signal,
        false AS flag, NULL::VARCHAR AS tier
    UNION ALL SELECT 'hiring', hiring_signal, NULL FROM primaries
    UNION ALL SELECT 'post', linkedin_post_signal, linkedin_post_topic FROM primaries
    UNION ALL SELECT 'new_leader', new_sales_hire_signal, new_sales_hire_tier FROM primaries
    UNION ALL SELECT 'tech_stack', tech_stack_signal, tech_stack_tier FROM primaries
    UNION ALL SELECT 'funding', funding_intent IS NOT NULL, funding_intent FROM primaries
    UNION ALL SELECT 'any', hiring_signal OR linkedin_post_signal OR new_sales_hire_signal
        OR 'HIGH' IN (funding_intent, tech_stack_tier), NULL FROM primaries
) GROUP BY signal
