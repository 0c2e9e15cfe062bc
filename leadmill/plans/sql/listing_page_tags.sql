SELECT ord, url,
    CASE WHEN contains(url, '/profile/') THEN NULL
        WHEN contains(url, 'digital-marketing') THEN 'digital-marketing'
        WHEN contains(url, 'lead-generation') THEN 'lead-generation'
        WHEN contains(url, 'sales-outsourcing') THEN 'sales-consulting' END AS category,
    list_any_value(list_transform(
        string_split(lower(regexp_replace(regexp_extract(url, '^[^?#]*'), '^[^/]*//', '')), '/')[2:],
        lambda segment: CASE WHEN segment IN ('us', 'united-states') THEN 'US'
            WHEN segment IN ('uk', 'united-kingdom', 'gb') THEN 'UK'
            WHEN segment IN ('ca', 'canada') THEN 'CA'
            WHEN segment IN ('au', 'australia') THEN 'AU' END)) AS country
FROM site_captures WHERE content_type = 'text/html'
