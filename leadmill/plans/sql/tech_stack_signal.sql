WITH findings AS (
    SELECT domain, ord, tools,
        list_transform(regexp_split_to_array(lower(tools), '[,/]'), lambda tool: {{trim tool}}) AS listed
    FROM latest_findings WHERE kind = 'tools'
)
SELECT domain, ord IS NOT NULL AS tech_stack_signal, {{stored tools}} AS tech_stack_tools,
    CASE WHEN list_has_any(listed,
            ['sendlark', 'cadenzo', 'reachwick', 'mailtrellis', 'pitchloom', 'dripvane']) THEN 'HIGH'
        WHEN list_has_any(listed, ['dealnook', 'clientorium', 'callmarrow', 'tablewren']) THEN 'MED'
        END AS tech_stack_tier
FROM lead_companies LEFT JOIN findings USING (domain)
