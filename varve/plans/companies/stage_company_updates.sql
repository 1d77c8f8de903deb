WITH latest AS (
    SELECT * FROM bronze_profiles
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange_code ORDER BY ingested_time DESC, record_id DESC) = 1
), keyed AS (
    SELECT symbol AS company_symbol, short_name AS company_shortname, long_name AS company_fullname,
           display_name AS company_display,
           (SELECT min(try_cast(i.industry_key AS INTEGER)) FROM dim_industry AS i WHERE i.industry = p.industry)
               AS industry_key,
           business_summary AS business_description,
           (SELECT min(try_cast(e.exchange_key AS INTEGER)) FROM dim_exchange AS e
            WHERE e.exchange_code = p.exchange_code) AS exchange_key,
           (SELECT min(try_cast(l.location_key AS INTEGER)) FROM dim_location AS l
            WHERE l.city = p.city AND l.country = p.country) AS location_key,
           phone, fax AS fax_number, website, first_trade_date AS ipo_date,
           (SELECT c.iso_num FROM bronze_countries AS c WHERE c.country_common = p.country AND c.iso_num IS NOT NULL
            ORDER BY c.ingested_time DESC, c.iso_num LIMIT 1) AS country_key,
           (SELECT max(c.currency_key) FROM dim_currency AS c WHERE c.is_current AND c.currency_iso_code = p.currency)
               AS currency_key,
           ingested_time AS created_at
    FROM latest AS p
), changed AS (
    SELECT * EXCLUDE (created_at) FROM keyed WHERE exchange_key IS NOT NULL
    EXCEPT
    SELECT company_symbol, company_shortname, company_fullname, company_display, industry_key, business_description,
           exchange_key, location_key, phone, fax_number, website, ipo_date, country_key, currency_key
    FROM dim_company WHERE is_current
)
SELECT (SELECT coalesce(max(d.company_key), 0) FROM dim_company AS d)
           + row_number() OVER (ORDER BY created_at, company_symbol, exchange_key) AS company_key,
       *, created_at AS updated_at
FROM keyed SEMI JOIN changed USING (company_symbol, exchange_key)
