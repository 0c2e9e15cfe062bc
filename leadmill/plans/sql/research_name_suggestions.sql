WITH typed AS (
    SELECT *, nullif(regexp_replace(lower(company_name), '[^\p{L}0-9]', '', 'g'), '') AS plain
    FROM unmatched_research
), known AS (
    SELECT *, nullif(regexp_replace(lower(company_name), '[^\p{L}0-9]', '', 'g'), '') AS plain
    FROM lead_companies
), pairs AS (
    -- levenshtein counts bytes, so it only narrows the pairs; the edit itself is found by character.
    SELECT t.ord, k.domain, k.company_name, (t.plain <> k.plain)::INT AS distance
    FROM typed t JOIN known k
        ON abs(length(t.plain) - length(k.plain)) <= 1 AND levenshtein(t.plain, k.plain) <= 4
    WHERE list_bool_or(list_transform(range(1, length(t.plain) + 2), lambda place:
        left(t.plain, place - 1) = left(k.plain, place - 1)
        AND (substr(t.plain, place + 1) IN (substr(k.plain, place + 1), substr(k.plain, place))
            OR substr(t.plain, place) = substr(k.plain, place + 1))))
)
SELECT t.ord, t.company_name, p.domain AS suggested_domain, p.company_name AS suggested_name,
    distance, count(p.domain) OVER (PARTITION BY t.ord) AS candidate_count
FROM typed t LEFT JOIN pairs p ON p.ord = t.ord
QUALIFY row_number() OVER (PARTITION BY t.ord ORDER BY distance, p.domain) = 1
