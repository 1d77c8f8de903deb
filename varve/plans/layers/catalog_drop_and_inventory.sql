SELECT database_name, table_name, row_count IS NOT NULL AS table_exists, column_count, row_count
FROM (VALUES
    ('bronze_db', 'bronze_countries', 6, (SELECT count(*) FROM bronze_countries)),
    ('bronze_db', 'currency_files', NULL, NULL),
    ('silver_db', 'dim_currency', 8, (SELECT count(*) FROM dim_currency)),
    ('gold_db', 'dim_company', 22, (SELECT count(*) FROM dim_company)),
    ('test_db', 'dim_customer', 8, (SELECT count(*) FROM dim_customer)),
    ('gold_db', 'dim_country', NULL, NULL),
    ('missing_db', 'dim_company', NULL, NULL)
) AS shapes (database_name, table_name, column_count, row_count)
