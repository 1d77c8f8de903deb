WITH on_list AS (
    SELECT DISTINCT feed, list_date AS run_date,
           CASE WHEN feed = 'sp500' THEN replace(symbol, '.', '-')
                ELSE regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END AS asked,
           asked <> '' AS is_listed
    FROM symbol_lists
), in_log AS (
    SELECT feed, run_date, symbol AS asked, count(*) AS tries, count(error_text) AS errors
    FROM profile_responses
    GROUP BY ALL
)
SELECT feed, run_date,
       count(*) FILTER (is_listed) AS listed,
       count(*) FILTER (is_listed AND errors < tries) AS answered,
       count(*) FILTER (is_listed AND errors = tries) AS failed,
       count(*) FILTER (is_listed AND tries IS NULL) AS never_asked,
       count(*) FILTER (is_listed IS NOT TRUE AND tries > 0) AS unlisted
FROM on_list FULL JOIN in_log USING (feed, run_date, asked)
GROUP BY ALL
