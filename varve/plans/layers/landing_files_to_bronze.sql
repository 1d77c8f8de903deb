SELECT feed, timezone('Asia/Bangkok', ingested_time)::DATE AS ingest_date,
       feed || '_profiles_' || strftime(ingest_date, '%Y%m%d') || '.parquet' AS landing_name,
       count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       sum(market_cap)::DECIMAL(38, 0) AS market_cap_sum
FROM bronze_profiles
GROUP BY feed, ingest_date
