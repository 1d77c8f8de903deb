SELECT iso2, iso3, iso_num, country, ingested_time,
       sha256(concat_ws('||', iso2, iso3, iso_num, country)) AS record_hash,
       sha256(concat_ws('||', coalesce(iso2, '<null>'), coalesce(iso3, '<null>'),
                        coalesce(iso_num::VARCHAR, '<null>'), coalesce(country, '<null>'))) AS null_safe_hash
FROM bronze_countries
