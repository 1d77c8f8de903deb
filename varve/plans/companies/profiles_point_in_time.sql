WITH records AS (
    SELECT DISTINCT record_id, symbol, market_cap, timezone('Asia/Bangkok', ingested_time)::DATE AS ingest_date
    FROM bronze_profiles
)
SELECT record_id, symbol, market_cap, ingest_date,
       first(d.company_key ORDER BY d.effective_date DESC, d.company_key DESC) AS company_key,
       max(d.effective_date) AS effective_date, count(DISTINCT d.company_key) AS candidate_count
FROM records
LEFT JOIN dim_company AS d
    ON company_symbol = symbol AND d.effective_date <= ingest_date
    AND coalesce(expiry_date, 'infinity') > ingest_date
GROUP BY record_id, symbol, market_cap, ingest_date
