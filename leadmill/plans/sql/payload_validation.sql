WITH judged AS (
    SELECT *, CASE WHEN kind NOT IN ('people', 'profiles') THEN 'unknown_kind'
        WHEN NOT {{filled payload}} THEN 'missing' WHEN NOT json_valid(payload) THEN 'corrupt'
        WHEN json_type(try_cast(payload AS JSON)) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN try_cast(payload AS JSON) END AS document
    FROM provider_items
)
SELECT ord, run_id, kind, status,
    CASE WHEN status = 'ok'
        THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(document))), ','), '')
        END AS field_names,
    CASE WHEN json_type(document -> 'currentPosition') = 'ARRAY'
        THEN json_array_length(document -> 'currentPosition')::INT END AS position_count
FROM judged
