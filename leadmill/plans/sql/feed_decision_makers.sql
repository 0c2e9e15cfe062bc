WITH searches AS (
    SELECT * FROM employee_searches WHERE len(results) > 0
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY ord) = 1
), found AS (
    SELECT * EXCLUDE (results), unnest(results) AS person, generate_subscripts(results, 1) AS person_no
    FROM searches
), titled AS (
    SELECT *, coalesce(
        list_any_value(list_transform(person.experiences, lambda job:
            CASE WHEN job.company_linkedin_url = found.company_linkedin_url
                THEN {{clean job.job_title}} END)),
        {{clean person.experiences[1].job_title}},
        {{clean person.headline}}) AS title
    FROM found WHERE person IS NOT NULL
)
SELECT ord, person_no::INT AS person_no, domain, {{clean company_name}} AS company_name,
    coalesce({{clean person.full_name}},
        nullif(concat_ws(' ', {{clean person.first_name}}, {{clean person.last_name}}), '')) AS full_name,
    title, {{clean person.linkedin_url}} AS linkedin_url,
    nullif(concat_ws(', ', {{clean person.location.city}}, {{clean person.location.country_code}}), '')
        AS location,
    {{discovery_rank title}} AS seniority_rank,
    bool_or(seniority_rank = 1) OVER (PARTITION BY domain) AS has_vp_of_sales
FROM titled
