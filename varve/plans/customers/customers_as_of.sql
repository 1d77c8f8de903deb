SELECT as_of, customer_id, email, first_name, valid_from,
       count(*) OVER (PARTITION BY as_of, customer_id) AS match_count
FROM unnest(['2026-01-01 00:00:00+00', '2026-02-01 00:00:00+00', '2026-03-01 00:00:00+00']::TIMESTAMPTZ[])
    AS moments (as_of)
JOIN dim_customer ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY as_of, customer_id
    ORDER BY valid_from DESC, email DESC NULLS LAST, first_name DESC NULLS LAST) = 1
