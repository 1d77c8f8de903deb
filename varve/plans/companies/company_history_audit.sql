WITH placed AS (
    SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY company_symbol, exchange_key) AS current_rows,
           count(*) OVER (PARTITION BY company_symbol, exchange_key, effective_date) AS rows_at_start,
           (SELECT min(effective_date) FROM dim_company
            WHERE company_symbol = d.company_symbol AND exchange_key = d.exchange_key
              AND effective_date > d.effective_date) AS next_start
    FROM dim_company AS d
    WHERE company_symbol IS NOT NULL AND exchange_key IS NOT NULL
), checked AS (
    SELECT company_symbol, exchange_key,
           current_rows = 0 AS no_current,
           is_current AND current_rows > 1 AS many_current,
           rows_at_start > 1 AS repeated_start,
           expiry_date < effective_date AS backward,
           NOT is_current AND expiry_date IS NULL AS open_history,
           coalesce(expiry_date, 'infinity') > next_start AS overlap,
           expiry_date < next_start AS gap
    FROM placed
)
SELECT company_symbol, exchange_key, problem, count(*) AS row_count
FROM checked UNPIVOT (occurs FOR problem IN (COLUMNS(* EXCLUDE (company_symbol, exchange_key))))
WHERE occurs
GROUP BY ALL
