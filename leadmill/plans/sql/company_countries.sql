SELECT source, ord, CASE
    WHEN lower(hq_country) IN ('united states', 'usa', 'us', 'u.s.', 'u.s.a.', 'america') THEN 'US'
    WHEN lower(hq_country) IN ('united kingdom', 'uk', 'u.k.', 'great britain', 'britain',
        'england', 'scotland', 'wales', 'northern ireland') THEN 'UK'
    WHEN lower(hq_country) IN ('canada', 'ca') THEN 'CA'
    WHEN lower(hq_country) IN ('australia', 'au', 'aus') THEN 'AU'
    -- The postal codes of the US states and DC, then of the Canadian provinces and territories.
    WHEN hq_country IN ('AK', 'AL', 'AR', 'AZ', 'CA', 'CO', 'CT', 'DC', 'DE', 'FL', 'GA', 'HI', 'IA', 'ID',
        'IL', 'IN', 'KS', 'KY', 'LA', 'MA', 'MD', 'ME', 'MI', 'MN', 'MO', 'MS', 'MT', 'NC', 'ND', 'NE', 'NH',
        'NJ', 'NM', 'NV', 'NY', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VA', 'VT', 'WA',
        'WI', 'WV', 'WY') THEN 'US'
    WHEN hq_country IN ('AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK', 'YT')
        THEN 'CA' END AS country
FROM conformed_companies
