WITH profiles AS (
    SELECT ord, run_id, try_cast(payload AS JSON) AS document
    FROM provider_items JOIN payload_validation USING (ord, run_id, kind)
    WHERE kind = 'profiles' AND position_count > 0
), entries AS (
    SELECT *, unnest(json_extract(document, '$.currentPosition[*]')) AS entry,
        generate_subscripts(json_extract(document, '$.currentPosition[*]'), 1) AS entry_no
    FROM profiles
), chosen AS (
    SELECT ord, run_id,
        {{json_string json_extract(document, '$.originalQuery.url')}} AS queried_url,
        {{json_string json_extract(document, '$.originalQuery.publicIdentifier')}} AS queried_id,
        {{json_string json_extract(document, '$.linkedinUrl')}} AS own_url,
        {{json_string json_extract(entry, '$.position')}} AS title,
        {{json_string json_extract(entry, '$.duration')}} AS duration,
        {{json_string json_extract(entry, '$.startDate.text')}} AS written,
        json_extract_string(entry, '$.startDate.year') AS year_text,
        json_extract_string(entry, '$.startDate.month') AS month_text
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY ord ORDER BY coalesce({{leader_title title}}, false) DESC, entry_no) = 1
), parsed AS (
    SELECT *, coalesce({{stored queried_url}}, {{stored queried_id}}, own_url) AS address,
        regexp_extract(duration, '(\d+){{space}}*yr', 1) AS stated_years,
        regexp_extract(duration, '(\d+){{space}}*mo', 1) AS stated_months,
        CASE WHEN regexp_full_match(month_text, '\d+') THEN try_cast(month_text AS DOUBLE)
            ELSE coalesce(month(try_strptime(left(month_text, 3), '%b')), 1) END AS month_no,
        CASE WHEN regexp_full_match({{trim written}}, '([A-Za-z]+ )?\d{4}')
            THEN try_strptime({{trim written}}, ['%b %Y', '%B %Y', '%Y']) END AS started
    FROM chosen
)
SELECT ord, run_id, {{person_key address}} AS person_key, {{stored title}} AS role,
    {{stored written}} AS start_text,
    try_cast(CASE WHEN stated_years || stated_months <> ''
            THEN 12 * ('0' || stated_years)::DOUBLE + ('0' || stated_months)::DOUBLE
        WHEN year_text IS NULL THEN date_diff('month', started, DATE '2026-09-11')
        WHEN regexp_full_match(year_text, '\d+')
            THEN (2026 - try_cast(year_text AS DOUBLE)) * 12 + 9 - month_no END AS INT) AS months
FROM parsed
