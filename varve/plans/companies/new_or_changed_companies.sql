SELECT s.company_key, s.company_symbol, s.exchange_key, s.company_fullname, s.created_at,
       CASE WHEN count(d.company_key) = 0 THEN 'new'
            WHEN bool_or(d.is_current AND d.created_at < s.created_at) THEN 'changed' END AS change_type
FROM company_updates AS s
LEFT JOIN dim_company AS d ON d.company_symbol = s.company_symbol AND d.exchange_key = s.exchange_key
GROUP BY s.company_key, s.company_symbol, s.exchange_key, s.company_fullname, s.created_at
HAVING change_type IS NOT NULL
