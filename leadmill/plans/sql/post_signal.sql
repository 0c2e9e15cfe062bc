SELECT domain, tier IS NOT NULL AS linkedin_post_signal, tier AS linkedin_post_topic,
    posted_day AS linkedin_post_date, url AS linkedin_post_url,
    left(snippet, 160) AS linkedin_post_snippet
FROM lead_companies LEFT JOIN post_hits USING (domain)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY tier, posted_day DESC, ord DESC) = 1
