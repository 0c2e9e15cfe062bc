SELECT feed.domain, web.ord IS NOT NULL OR trusted.ord IS NOT NULL AS hiring_signal,
    CASE WHEN web.ord IS NOT NULL THEN {{stored web.job_title}}
        WHEN trusted.ord IS NOT NULL THEN feed.hiring_job_title END AS hiring_job_title,
    CASE WHEN web.ord IS NOT NULL THEN {{stored web.job_url}}
        WHEN trusted.ord IS NOT NULL THEN feed.hiring_job_url END AS hiring_job_url,
    CASE WHEN coalesce(web.ord, trusted.ord) IS NOT NULL THEN feed.hiring_date END AS hiring_date,
    CASE WHEN trusted.ord IS NOT NULL THEN 'feed' ELSE {{stored web.found_on}} END AS hiring_source
FROM hiring_feed_signal feed
    LEFT JOIN latest_findings web ON web.domain = feed.domain AND web.kind = 'hiring'
    LEFT JOIN latest_findings trusted ON trusted.domain = feed.domain AND trusted.kind = 'keep'
