WITH history AS (
    SELECT as_of, domain, count(*) AS job_count,
        first(title ORDER BY is_core DESC, posted_day DESC, ord) AS hiring_job_title,
        first(posted_day ORDER BY is_core DESC, posted_day DESC, ord) AS hiring_date
    FROM (SELECT DATE '2026-09-11' - 7 * week::INT AS as_of FROM range(12) weeks (week))
        JOIN matched_adverts ON posted_day BETWEEN as_of - 30 AND as_of AND landed_at::DATE <= as_of
    GROUP BY as_of, domain
)
SELECT h.*, CASE WHEN h.as_of > DATE '2026-09-11' - 77 THEN earlier.domain IS NULL END AS newly_hiring
FROM history h LEFT JOIN history earlier ON earlier.domain = h.domain AND earlier.as_of = h.as_of - 7
