WITH marked AS (
    SELECT *, is_current AND EXISTS (
        FROM company_updates AS s WHERE d.company_symbol = s.company_symbol AND d.exchange_key = s.exchange_key) AS hit
    FROM dim_company AS d
)
SELECT company_key, company_symbol, exchange_key, is_current AND NOT hit AS is_current, effective_date,
       CASE WHEN hit THEN DATE '2026-03-15' ELSE expiry_date END AS expiry_date, hit AS was_expired
FROM marked
