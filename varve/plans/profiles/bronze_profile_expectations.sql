WITH checked AS (
    SELECT feed,
           coalesce(market_cap, 0) <= 0 AS market_cap_positive,
           sector IS NULL OR industry IS NULL AS classified,
           NOT isfinite(coalesce(trailing_pe, 0)) AS pe_finite,
           NOT EXISTS (FROM dim_currency WHERE is_current AND currency_iso_code = currency) AS currency_known,
           count(*) OVER (PARTITION BY feed, symbol, ingested_time) > 1 AS one_per_load
    FROM bronze_profiles
)
SELECT feed, rule_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       failed_rows = 0 AS passed
FROM checked UNPIVOT (fails FOR rule_name IN (COLUMNS(* EXCLUDE (feed))))
GROUP BY feed, rule_name
