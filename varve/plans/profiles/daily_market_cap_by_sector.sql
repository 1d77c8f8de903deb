WITH latest AS (
    SELECT *, timezone('Asia/Bangkok', ingested_time)::DATE AS ingest_date FROM bronze_profiles
    WHERE market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY ingested_time DESC, record_id DESC) = 1
), currencies AS (
    SELECT * FROM dim_currency
    WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY currency_iso_code ORDER BY effective_date DESC, currency_name DESC NULLS LAST) = 1
)
SELECT ingest_date, currency, sector, currency_name, count(*) AS company_count,
       sum(market_cap)::DECIMAL(38, 0) AS total_market_cap,
       first(symbol ORDER BY market_cap DESC, symbol) AS largest_symbol
FROM latest LEFT JOIN currencies ON currency = currency_iso_code
GROUP BY ALL
