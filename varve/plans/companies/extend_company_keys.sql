SELECT company_symbol AS symbol, min(company_key) AS durable_key, false AS is_new
FROM dim_company
WHERE company_symbol IS NOT NULL
GROUP BY company_symbol
UNION ALL
SELECT symbol,
       (SELECT coalesce(max(company_key), 0) FROM dim_company)
           + row_number() OVER (ORDER BY min(ingested_time), symbol),
       true
FROM bronze_profiles ANTI JOIN dim_company ON symbol = company_symbol
GROUP BY symbol
