WITH latest AS (
    SELECT * FROM company_updates
    QUALIFY row_number() OVER (PARTITION BY company_symbol ORDER BY created_at DESC, company_key DESC) = 1
), changes AS (
    SELECT company_symbol, company_key AS inserted_key FROM latest AS s
    WHERE NOT EXISTS (FROM dim_company AS d WHERE d.company_symbol = s.company_symbol)
       OR EXISTS (FROM dim_company AS d WHERE d.company_symbol = s.company_symbol
                  AND d.is_current AND d.created_at < s.created_at)
), stored AS (
    SELECT company_symbol, count(*) AS versions, count(*) FILTER (is_current) AS currents
    FROM dim_company
    GROUP BY ALL
)
SELECT company_symbol, coalesce(versions, 0) + (inserted_key IS NOT NULL)::BIGINT AS version_count,
       CASE WHEN inserted_key IS NULL THEN currents ELSE 1 END AS current_count,
       CASE WHEN inserted_key IS NULL THEN 0 ELSE coalesce(currents, 0) END AS expired_count, inserted_key
FROM stored FULL JOIN changes USING (company_symbol)
WHERE company_symbol IS NOT NULL
