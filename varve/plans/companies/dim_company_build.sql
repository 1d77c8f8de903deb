WITH latest AS (
    SELECT * FROM bronze_profiles
    WHERE exchange_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange_code ORDER BY ingested_time DESC, record_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY symbol, exchange_code) AS company_key,
       symbol AS company_symbol, long_name AS company_fullname,
       dense_rank() OVER (ORDER BY exchange_code)::INTEGER AS exchange_key,
       CASE WHEN industry IS NOT NULL THEN dense_rank() OVER (ORDER BY industry NULLS LAST) END::INTEGER
           AS industry_key,
       (SELECT first(iso_num ORDER BY c.ingested_time DESC, iso_num) FROM bronze_countries AS c
        WHERE c.country_common = p.country AND iso_num IS NOT NULL) AS country_key,
       (SELECT max(d.currency_key) FROM dim_currency AS d
        WHERE d.is_current AND currency_iso_code = p.currency) AS currency_key,
       first_trade_date AS ipo_date, true AS is_current,
       timezone('Asia/Bangkok', ingested_time)::DATE AS effective_date
FROM latest AS p
