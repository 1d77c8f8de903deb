WITH records AS (
    SELECT DISTINCT * FROM profile_responses
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM records AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
)
SELECT response_id, feed, run_date, symbol, fetched_at,
       max(text) FILTER (key_name = 'longName') AS long_name,
       max(try_cast(text AS DOUBLE)) FILTER (
           key_name = 'marketCap' AND isfinite(try_cast(text AS DOUBLE))) AS market_cap
FROM members
GROUP BY ALL
