WITH items AS (
    SELECT ord, try_cast(payload AS JSON) AS document
    FROM provider_items JOIN payload_validation USING (ord, kind)
    WHERE kind = 'people' AND status = 'ok'
), members AS (
    SELECT ord, lower(unnest(json_keys(document))) AS key,
        unnest(json_extract(document, '$.*')) AS content,
        generate_subscripts(json_keys(document), 1) AS key_no
    FROM items
), candidates AS (
    SELECT field, unnest(spellings) AS candidate, generate_subscripts(spellings, 1) AS candidate_no
    FROM (VALUES
        ('name', ['full_name', 'fullname', 'name']),
        ('first', ['first_name', 'firstname']),
        ('last', ['last_name', 'lastname']),
        ('title', ['title', 'headline', 'job_title', 'jobtitle']),
        ('profile', ['linkedin_url', 'linkedinurl', 'linkedin', 'person_linkedin_url']),
        ('email', ['email', 'work_email', 'emailaddress']),
        ('seniority', ['seniority', 'seniority_level']),
        ('site', ['organization_domain', 'company_domain', 'companydomain', 'domain',
            'organization_website_url', 'website_url', 'website'])
    ) fields (field, spellings)
), chosen AS (
    SELECT ord, field, key = candidate AS is_equal, {{json_string content}} AS raw,
        {{clean raw}} AS value
    FROM members JOIN candidates ON contains(key, candidate)
    QUALIFY row_number() OVER (PARTITION BY ord, field ORDER BY is_equal DESC, candidate_no, key_no) = 1
)
SELECT ord,
    CASE WHEN NOT bool_or(is_equal AND field = 'name') AND bool_or(is_equal AND field IN ('first', 'last'))
        THEN string_agg(value, ' ' ORDER BY field) FILTER (field IN ('first', 'last'))
        ELSE max(value) FILTER (field = 'name') END AS full_name,
    max(value) FILTER (field = 'title') AS title,
    max(value) FILTER (field = 'profile') AS linkedin_url,
    max(value) FILTER (field = 'email') AS provider_email,
    max(value) FILTER (field = 'seniority') AS seniority,
    max(value) FILTER (field = 'site') AS company_site
FROM items LEFT JOIN chosen USING (ord) GROUP BY ord
