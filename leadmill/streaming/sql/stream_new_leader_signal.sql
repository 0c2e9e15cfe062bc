SELECT * EXCLUDE (ord) FROM new_leader_hits
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY run_id DESC, months, ord) = 1
