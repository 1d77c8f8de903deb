WITH cells AS (
    SELECT record_id, feed, symbol, ingested_time,
           unnest(['long_name', 'sector', 'industry', 'phone', 'website']) AS attribute_name,
           unnest([long_name, sector, industry, phone, website]) AS new_value
    FROM (SELECT DISTINCT * FROM bronze_profiles)
)
SELECT record_id, attribute_name, feed, symbol, lag(new_value) OVER w AS old_value, new_value,
       ingested_time AS changed_at
FROM cells
WINDOW w AS (PARTITION BY feed, symbol, attribute_name ORDER BY ingested_time, record_id)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
