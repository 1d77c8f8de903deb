WITH records AS (
    SELECT DISTINCT * FROM profile_responses
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM records AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
), described AS (
    SELECT *,
           type <> 'NULL' AND text NOT IN ('', 'Infinity', '-Infinity', 'inf', '-inf') AS is_present,
           regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_numeric
    FROM members
), decided AS (
    SELECT *, type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR bool_and(is_numeric) OVER (PARTITION BY feed, run_date, key_name) AS as_number
    FROM described
    WHERE is_present
)
SELECT response_id, key_name,
       CASE WHEN as_number THEN text::DOUBLE END AS number_value,
       CASE WHEN NOT as_number THEN text END AS text_value
FROM decided
WHERE type NOT IN ('ARRAY', 'OBJECT') AND (NOT as_number OR isfinite(try_cast(text AS DOUBLE)))
