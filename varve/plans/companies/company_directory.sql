WITH countries AS (
    SELECT iso_num, country AS country_name FROM bronze_countries
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_num ORDER BY ingested_time DESC, country DESC) = 1
), currencies AS (
    SELECT currency_key, currency_iso_code, currency_name FROM dim_currency
    QUALIFY row_number() OVER (
        PARTITION BY currency_key
        ORDER BY effective_date DESC, currency_iso_code DESC NULLS LAST, currency_name DESC NULLS LAST
    ) = 1
), market_caps AS (
    SELECT symbol, exchange_code AS listed_on, market_cap FROM bronze_profiles
    WHERE market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange_code ORDER BY ingested_time DESC, record_id DESC) = 1
)
SELECT company_key, company_symbol, company_fullname, exchange_code, exchange_name, industry, sector, city,
       country_name, currency_iso_code, currency_name, market_cap
FROM dim_company
LEFT JOIN dim_exchange USING (exchange_key)
LEFT JOIN dim_industry USING (industry_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN countries ON iso_num = country_key
LEFT JOIN currencies USING (currency_key)
LEFT JOIN market_caps ON symbol = company_symbol AND listed_on = exchange_code
WHERE is_current
