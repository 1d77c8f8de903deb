WITH checked (column_name, key_value, is_current, status) AS (
    SELECT 'country_key', country_key::VARCHAR, is_current,
           CASE WHEN country_key IS NULL THEN 'missing'
                WHEN country_key IN (SELECT iso_num FROM bronze_countries) THEN 'ok'
                ELSE 'unknown' END
    FROM dim_company
    UNION ALL
    SELECT 'currency_key', currency_key, is_current,
           CASE WHEN currency_key IS NULL THEN 'missing'
                WHEN currency_key IN (SELECT currency_key FROM dim_currency WHERE is_current) THEN 'ok'
                WHEN currency_key IN (SELECT currency_key FROM dim_currency) THEN 'closed'
                ELSE 'unknown' END
    FROM dim_company
)
SELECT column_name, status, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows,
       count(DISTINCT key_value) AS value_count
FROM checked
GROUP BY ALL
