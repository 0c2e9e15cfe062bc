WITH parsed AS (
    SELECT source, ord, revenue_bucket, {{trim replace(headcount_bucket, ',', '')}} AS label,
        regexp_extract_all(label, '\d+') AS numbers,
        try_cast(numbers[1] AS INT) AS low,
        CASE WHEN label LIKE '%+' THEN 999999
            ELSE try_cast(numbers[least(2, len(numbers))] AS INT) END AS high
    FROM conformed_companies
), revenue (revenue_bucket, revenue_min, revenue_max) AS (
    VALUES ('Less than $1M', 0, 1e6), ('$1M to $10M', 1e6, 1e7), ('$10M to $50M', 1e7, 5e7),
        ('$50M to $100M', 5e7, 1e8)
)
SELECT source, ord,
    CASE WHEN high IS NOT NULL THEN low END AS headcount_min,
    CASE WHEN low IS NOT NULL THEN high END AS headcount_max,
    revenue_min::BIGINT AS revenue_min, revenue_max::BIGINT AS revenue_max
FROM parsed LEFT JOIN revenue USING (revenue_bucket)
