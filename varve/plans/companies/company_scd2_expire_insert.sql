WITH counted AS (
    SELECT * FROM (SELECT DISTINCT * FROM company_updates)
    QUALIFY company_symbol IS NULL OR exchange_key IS NULL OR row_number() OVER (
        PARTITION BY company_symbol, exchange_key ORDER BY created_at DESC, company_key DESC) = 1
), changes AS (
    SELECT * FROM counted AS s
    WHERE NOT EXISTS (FROM dim_company AS d WHERE d.company_symbol = s.company_symbol AND d.exchange_key = s.exchange_key)
       OR EXISTS (FROM dim_company AS d WHERE d.company_symbol = s.company_symbol AND d.exchange_key = s.exchange_key
                  AND d.is_current AND d.created_at < s.created_at)
)
SELECT d.company_key, d.company_symbol, d.exchange_key, d.company_fullname, d.previous_name, d.phone,
       d.created_at, d.is_current AND s.company_key IS NULL AS is_current, d.effective_date,
       CASE WHEN s.company_key IS NULL THEN d.expiry_date ELSE DATE '2026-03-15' END AS expiry_date
FROM dim_company AS d
LEFT JOIN changes AS s ON d.company_symbol = s.company_symbol AND d.exchange_key = s.exchange_key AND d.is_current
UNION ALL
SELECT company_key, company_symbol, exchange_key, company_fullname, NULL, phone,
       created_at, true, DATE '2026-03-15', NULL
FROM changes
