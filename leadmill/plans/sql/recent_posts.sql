WITH delivered AS (
    SELECT DISTINCT ord, {{person_key target_url}} AS person_key, posted_date,
        {{day posted_date}} AS posted_day, coalesce({{stored post_url}}, {{stored share_url}}) AS url
    FROM profile_posts
), posts AS (
    SELECT * FROM delivered WHERE person_key IS NOT NULL
    QUALIFY url IS NULL OR ord = min(ord) OVER (PARTITION BY person_key, url)
)
SELECT ord, person_key,
    row_number() OVER (PARTITION BY person_key ORDER BY posted_date DESC, ord DESC)::INT AS post_no,
    posted_day, url
FROM posts WHERE posted_day BETWEEN DATE '2026-06-11' AND DATE '2026-09-11' QUALIFY post_no <= 10
