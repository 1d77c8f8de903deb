WITH records AS (
    SELECT *, row_number() OVER (ORDER BY ingested_time, record_id) AS turn FROM bronze_profiles
)
-- arg_max skips the rows in which its first argument is null.
SELECT symbol, arg_max(long_name, turn) AS long_name, arg_max(sector, turn) AS sector,
       arg_max(industry, turn) AS industry, arg_max(country, turn) AS country,
       arg_max(currency, turn) AS currency, arg_max(market_cap, turn) AS market_cap,
       arg_max(trailing_pe, turn) FILTER (isfinite(trailing_pe)) AS trailing_pe,
       min(ingested_time) AS first_seen, max(ingested_time) AS last_seen,
       count(DISTINCT record_id) AS record_count, count(DISTINCT feed) AS feed_count
FROM records
GROUP BY symbol
