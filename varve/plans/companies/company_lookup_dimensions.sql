WITH sightings (dimension_name, parent_name, member_name, symbol) AS (
    SELECT 'exchange', NULL, exchange_code, symbol FROM bronze_profiles
    UNION ALL SELECT 'industry', sector, industry, symbol FROM bronze_profiles
    UNION ALL SELECT 'location', country, city, symbol FROM bronze_profiles
)
SELECT dimension_name,
       row_number() OVER (PARTITION BY dimension_name ORDER BY parent_name NULLS FIRST, member_name)::INTEGER
           AS member_key,
       parent_name, member_name, count(DISTINCT symbol) AS symbol_count
FROM sightings
WHERE member_name IS NOT NULL
GROUP BY dimension_name, parent_name, member_name
