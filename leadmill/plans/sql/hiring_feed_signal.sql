WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS hits
    FROM matched_adverts SEMI JOIN job_hits USING (ord)
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY is_core DESC, posted_day DESC, ord) = 1
)
SELECT domain, hits IS NOT NULL AS hiring_signal, coalesce(hits, 0) AS job_count,
    title AS hiring_job_title, posted_day AS hiring_date, url AS hiring_job_url
FROM lead_companies LEFT JOIN best USING (domain)
