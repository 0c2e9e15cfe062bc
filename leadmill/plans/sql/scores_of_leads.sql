-- Scores a relation named "leads" that has all lead and signal columns.
SELECT *, least(100,
        CASE WHEN hiring_signal THEN 15 ELSE 0 END
        + CASE tech_stack_tier WHEN 'HIGH' THEN 12 WHEN 'MED' THEN 4 ELSE 0 END
        + CASE new_sales_hire_tier WHEN 'HIGH' THEN 10 WHEN 'MED' THEN 6 ELSE 0 END
        + CASE funding_intent WHEN 'HIGH' THEN 8 WHEN 'MED' THEN 4 ELSE 0 END
        + CASE linkedin_post_topic WHEN 'HIGH' THEN 10 WHEN 'MED' THEN 3 ELSE 0 END
        + CASE WHEN email IS NULL THEN 0 ELSE 15 END
        + CASE contact_seniority WHEN 'Sales Leader' THEN 20 WHEN 'Other' THEN 5 ELSE 15 END
        + CASE WHEN has_sales_leader THEN 10 ELSE 0 END) AS lead_score,
    nullif(concat_ws(' | ',
        CASE WHEN hiring_signal THEN concat('Hiring:', left(hiring_job_title, 40)) END,
        CASE tech_stack_tier WHEN 'HIGH' THEN concat('Uses outbound tool:', tech_stack_tools)
            WHEN 'MED' THEN concat('CRM:', tech_stack_tools) END,
        CASE new_sales_hire_tier
            WHEN 'HIGH' THEN concat('New sales leader<=6mo:', new_sales_hire_role)
            WHEN 'MED' THEN concat('New sales leader<=12mo:', new_sales_hire_role) END,
        CASE funding_intent WHEN 'HIGH' THEN concat('Funded<=12mo:', last_funding_type)
            WHEN 'MED' THEN 'Funded<=24mo' END,
        CASE linkedin_post_topic WHEN 'HIGH' THEN 'Posts on cold-email/deliverability(HIGH)'
            WHEN 'MED' THEN 'Posts on outbound/GTM(MED)' END,
        CASE WHEN email IS NOT NULL THEN 'Verified email' END), '') AS qualification_notes
FROM leads
