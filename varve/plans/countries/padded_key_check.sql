SELECT iso_num, lpad(iso_num::VARCHAR, 4, '0') AS country_key, iso_num BETWEEN 0 AND 9999 AS fits,
       count(*) OVER (PARTITION BY country_key) AS codes_sharing_key,
       count(DISTINCT iso2) AS iso2_count, count(*) AS row_count
FROM bronze_countries
WHERE iso_num IS NOT NULL
GROUP BY iso_num
