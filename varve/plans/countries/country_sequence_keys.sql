SELECT row_number() OVER (
           ORDER BY iso2 NULLS FIRST, ingested_time, iso3 NULLS FIRST, iso_num NULLS FIRST,
                    country NULLS FIRST, country_common NULLS FIRST) AS seq_no,
       printf('%04d', seq_no) AS seq_id, *
FROM bronze_countries
