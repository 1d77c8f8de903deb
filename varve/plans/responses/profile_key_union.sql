WITH records AS (
    SELECT DISTINCT * FROM profile_responses
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM records AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
)
SELECT feed, key_name, count(*) AS present_count, count(*) FILTER (type <> 'NULL') AS filled_count,
       record_count - count(*) AS missing_count,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM members JOIN (SELECT feed, count(*) AS record_count FROM records GROUP BY feed) USING (feed)
GROUP BY feed, key_name, record_count
