WITH lines AS (
    SELECT line_id, list_date, regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS asked
    FROM symbol_lists
    WHERE feed = 'nasdaq' AND NOT contains(symbol, '^') AND sector IS NOT NULL
      AND industry <> 'Blank Checks' AND market_cap > 50000000 AND NOT isnan(market_cap) AND volume > 10000
      AND NOT regexp_matches(coalesce(security_name, ''), 'warrant|rights|units', 'i')
), tries AS (
    SELECT * FROM (SELECT DISTINCT * FROM profile_responses WHERE feed = 'nasdaq')
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY fetched_at, response_id) <= 3
), answers AS (
    SELECT * FROM tries
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY fetched_at, response_id) = 1
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM answers AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
)
SELECT line_id, asked AS symbol,
       max(text) FILTER (key_name = 'longName' AND text NOT IN ('Infinity', '-Infinity', 'inf', '-inf')) AS long_name,
       max(try_cast(text AS DOUBLE)) FILTER (
           key_name = 'marketCap' AND isfinite(try_cast(text AS DOUBLE))) AS market_cap,
       max(try_cast(text AS DOUBLE)) FILTER (
           key_name = 'trailingPE' AND isfinite(try_cast(text AS DOUBLE))) AS trailing_pe,
       timezone('UTC', list_date::TIMESTAMP) AS ingested_time
FROM lines
JOIN answers AS a ON a.run_date = list_date AND a.symbol = asked
LEFT JOIN members USING (response_id)
GROUP BY line_id, list_date, asked
HAVING bool_or(key_name = 'marketCap' AND type <> 'NULL'
               AND (type = 'VARCHAR' OR try_cast(text AS DOUBLE) IS DISTINCT FROM 0))
