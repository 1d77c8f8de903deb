WITH lines AS (
    SELECT feed, list_date AS run_date,
           CASE WHEN feed = 'sp500' THEN replace(symbol, '.', '-')
                ELSE regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END AS symbol
    FROM symbol_lists
    WHERE feed IN ('amex', 'sp500')
       OR feed = 'nyse' AND NOT contains(symbol, '^')
       OR feed = 'nasdaq' AND NOT contains(symbol, '^') AND sector IS NOT NULL
          AND industry <> 'Blank Checks' AND market_cap > 50000000 AND NOT isnan(market_cap) AND volume > 10000
          AND NOT regexp_matches(coalesce(security_name, ''), 'warrant|rights|units', 'i')
), tries AS (
    SELECT * FROM (SELECT DISTINCT * FROM profile_responses)
    QUALIFY row_number() OVER (PARTITION BY feed, run_date, symbol ORDER BY fetched_at, response_id)
            <= if(feed = 'nasdaq', 3, 1)
), answers AS (
    SELECT * FROM tries
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY feed, run_date, symbol ORDER BY fetched_at, response_id) = 1
), members AS (
    SELECT response_id, feed, m.key, m.type, m.value ->> '$' AS text, try_cast(text AS DOUBLE) AS number
    FROM answers, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
), records AS (
    SELECT response_id,
           map_from_entries(
               list((key, text)) FILTER (feed <> 'nasdaq' OR text NOT IN ('Infinity', '-Infinity', 'inf', '-inf'))
           ) AS texts,
           map_from_entries(list((key, number)) FILTER (isfinite(number))) AS numbers,
           map_from_entries(list((key, try_cast(text AS BIGINT))) FILTER (type LIKE '%BIGINT')) AS integers,
           bool_or(key = 'marketCap' AND type <> 'NULL' AND (type = 'VARCHAR' OR number IS DISTINCT FROM 0)) AS valued
    FROM members
    GROUP BY response_id
)
SELECT response_id AS record_id, feed, symbol,
       texts['shortName'] AS short_name, texts['longName'] AS long_name, texts['displayName'] AS display_name,
       texts['exchange'] AS exchange_code, texts['sector'] AS sector, texts['industry'] AS industry,
       texts['longBusinessSummary'] AS business_summary, texts['city'] AS city, texts['country'] AS country,
       texts['currency'] AS currency, texts['phone'] AS phone, texts['fax'] AS fax, texts['website'] AS website,
       NULL::DATE AS first_trade_date, try_cast(integers['fullTimeEmployees'] AS INTEGER) AS employees,
       integers['totalRevenue'] AS total_revenue, try_cast(trunc(numbers['marketCap']) AS BIGINT) AS market_cap,
       numbers['trailingPE'] AS trailing_pe, timezone('UTC', run_date::TIMESTAMP) AS ingested_time
FROM lines
JOIN answers USING (feed, run_date, symbol)
LEFT JOIN records USING (response_id)
WHERE feed <> 'nasdaq' OR valued
