SELECT DISTINCT lpad(iso_num::VARCHAR, 4, '0') AS country_key,
       country AS country_name, country_common AS country_full_name,
       iso2 AS country_iso_code_2, iso3 AS country_iso_code_3, iso_num AS country_num_code,
       ingested_time
FROM bronze_countries
