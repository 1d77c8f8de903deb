WITH daily AS (
    SELECT symbol, timezone('Asia/Bangkok', ingested_time)::DATE AS ingest_date, market_cap, total_revenue, employees,
           CASE WHEN isfinite(trailing_pe) THEN trailing_pe END AS trailing_pe
    FROM bronze_profiles
    QUALIFY row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY ingested_time DESC, record_id DESC) = 1
)
SELECT company_key, daily.*
FROM daily
LEFT JOIN dim_company
    ON company_symbol = symbol AND effective_date <= ingest_date AND coalesce(expiry_date > ingest_date, true)
QUALIFY row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY effective_date DESC, company_key DESC) = 1
