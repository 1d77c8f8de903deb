SELECT iso2, iso3, iso_num, country, country_common,
       min(ingested_time) AS first_ingested, max(ingested_time) AS last_ingested,
       count(*) AS row_count, count(DISTINCT ingested_time) AS load_count
FROM bronze_countries
GROUP BY ALL
