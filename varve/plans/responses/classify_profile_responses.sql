WITH records AS (
    SELECT DISTINCT * FROM profile_responses
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM records AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
), valued AS (
    SELECT response_id FROM members
    WHERE key_name = 'marketCap' AND type <> 'NULL'
      AND (type = 'VARCHAR' OR try_cast(text AS DOUBLE) IS DISTINCT FROM 0)
), classified AS (
    SELECT DISTINCT response_id, feed, run_date, symbol,
           CASE WHEN response_id IN (SELECT response_id FROM valued) THEN 'OK'
                WHEN response_id IN (SELECT response_id FROM members) THEN 'FILTERED'
                WHEN response_id IN (SELECT response_id FROM records) THEN 'NO_DATA'
                ELSE 'ERROR' END AS status
    FROM profile_responses
)
SELECT *, status = 'ERROR' AS should_retry FROM classified
