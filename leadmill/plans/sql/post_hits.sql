SELECT DISTINCT r.ord, t.domain, t.contact_name,
    CASE WHEN regexp_matches(lower(content), 'cold email|cold outreach|cold call|deliverabilit|email warm|'
            || 'email sequenc|inbox placement|spam folder|sender reputation|domain reputation|'
            || 'bounce rate|open rate|reply rate|land in the inbox|primary inbox') THEN 'HIGH'
        WHEN regexp_matches(lower(content), '{{word outbound|sdr|bdr|gtm}}|prospect|pipeline generation|'
            || 'lead generation|sales engagement|sales development|sales cadence|scaling sales|'
            || 'scaling outbound|book(ing)? (more )?meetings|go[ -]to[ -]market|outreach sequence')
            THEN 'MED' END AS tier,
    r.posted_day, r.url, replace(left(content, 200), chr(10), ' ') AS snippet
FROM recent_posts r JOIN profile_posts p ON p.ord = r.ord
    JOIN profile_targets t ON t.person_key = r.person_key AND t.purpose = 'posts'
WHERE tier IS NOT NULL
