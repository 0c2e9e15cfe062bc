SELECT ord, {{discovery_rank title}} AS discovery_rank, {{qualify_rank title}} AS qualify_rank,
    ['Sales Leader', 'Sales/Growth', 'Founder/CEO', 'Other'][qualify_rank] AS seniority
FROM contacts
