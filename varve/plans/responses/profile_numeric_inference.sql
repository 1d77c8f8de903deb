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
)
SELECT feed, run_date, key_name,
       count(*) FILTER (is_present) AS value_count, count(*) FILTER (is_numeric) AS numeric_count,
       CASE value_count WHEN numeric_count THEN 'double'
                        WHEN count(*) FILTER (type = 'BOOLEAN') THEN 'boolean'
                        ELSE 'string' END AS inferred_type
FROM described
GROUP BY feed, run_date, key_name
