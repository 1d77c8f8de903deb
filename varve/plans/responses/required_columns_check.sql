WITH records AS (
    SELECT DISTINCT * FROM profile_responses
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM records AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
), loads AS (
    SELECT feed, run_date, count(DISTINCT key_name) AS column_count, list(DISTINCT key_name) AS present
    FROM (SELECT DISTINCT feed, run_date FROM profile_responses) LEFT JOIN members USING (feed, run_date)
    GROUP BY ALL
), checked AS (
    SELECT *, [k FOR k IN ['currency', 'longName', 'marketCap', 'sector'] IF NOT list_contains(present, k)]
                  AS absent
    FROM loads
)
SELECT feed, run_date, column_count, coalesce(array_to_string(absent, ','), '') AS missing_columns,
       len(absent) = 0 AS passed
FROM checked
