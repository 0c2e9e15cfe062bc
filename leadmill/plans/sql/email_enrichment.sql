WITH usable AS (
    SELECT *, {{person_key person_linkedin_url}} AS person_key,
        [lower({{trim first_name}}), lower({{trim last_name}}), lower({{trim org_domain}})] AS name_key
    FROM email_index WHERE {{filled email_address}}
), searched AS (
    SELECT ord, domain, {{person_key person_linkedin_url}} AS person_key,
        regexp_split_to_array(lower({{trim full_name}}), '{{space}}+') AS pieces,
        [pieces[1], pieces[-1], lower({{trim domain}})] AS name_key
    FROM contacts WHERE NOT {{filled email}}
), finds AS (
    SELECT * FROM (
        SELECT s.ord, s.domain, 'profile' AS matched_by, email_address, email_status
        FROM searched s JOIN (
            SELECT * FROM usable QUALIFY ord = min(ord) OVER (PARTITION BY person_key)
        ) USING (person_key)
        UNION ALL
        SELECT s.ord, s.domain, 'name', email_address, email_status
        FROM searched s JOIN (
            SELECT * FROM usable QUALIFY ord = min(ord) OVER (PARTITION BY name_key)
        ) USING (name_key)
        WHERE len(pieces) > 1
    ) QUALIFY row_number() OVER (PARTITION BY ord ORDER BY matched_by DESC) = 1
), judged AS (
    SELECT *, {{root_domain email_address}} AS found_at, {{root_domain domain}} AS works_at FROM finds
)
SELECT c.ord, c.domain,
    coalesce({{clean c.email}}, CASE WHEN found_at = works_at THEN {{trim email_address}} END) AS email,
    CASE WHEN {{filled c.email}} THEN c.email_status WHEN j.ord IS NULL THEN 'not_found'
        WHEN found_at = works_at THEN coalesce({{stored j.email_status}}, 'VALID')
        ELSE concat('other_domain:', found_at) END AS email_status,
    CASE WHEN {{filled c.email}} THEN 'kept' ELSE j.matched_by END AS matched_by
FROM contacts c LEFT JOIN judged j ON j.ord = c.ord
