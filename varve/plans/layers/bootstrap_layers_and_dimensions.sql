WITH fitting_currencies AS (
    SELECT * FROM dim_currency
    WHERE length(currency_key) <= 10
      AND coalesce(length(currency_name), 0) <= 30
      AND coalesce(length(currency_iso_code), 0) <= 10
), filled AS (
    SELECT 'gold_db' AS database_name, 'dim_company' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_company)
    UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'silver_db', 'dim_currency', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fitting_currencies)
    UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT database_name, table_name, column_name, ordinal_position::INTEGER AS ordinal, row_count, filled_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
