WITH lines AS (
    SELECT *,
           CASE WHEN feed = 'sp500' THEN replace(symbol, '.', '-')
                ELSE regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END AS asked
    FROM symbol_lists
)
SELECT DISTINCT line_id, response_id, r.feed, run_date, r.symbol, fetched_at, security_name
FROM lines AS l
JOIN profile_responses AS r ON l.feed = r.feed AND list_date = run_date AND asked = r.symbol
WHERE error_text IS NULL
