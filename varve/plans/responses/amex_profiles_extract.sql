WITH lines AS (
    SELECT line_id, list_date, regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS asked
    FROM symbol_lists
    WHERE feed = 'amex'
), tries AS (
    SELECT * FROM (SELECT DISTINCT * FROM profile_responses WHERE feed = 'amex')
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY fetched_at, response_id) <= 1
), answers AS (
    SELECT * FROM tries
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM answers AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
)
SELECT line_id, list_date, asked AS symbol,
       max(text) FILTER (key_name = 'longName') AS long_name,
       max(text) FILTER (key_name = 'sector') AS sector,
       (1 + count(*) FILTER (key_name <> 'symbol'))::INTEGER AS key_count
FROM lines
JOIN answers AS a ON a.run_date = list_date AND a.symbol = asked
LEFT JOIN members USING (response_id)
GROUP BY line_id, list_date, asked
