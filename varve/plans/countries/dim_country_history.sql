WITH loads AS (
    SELECT * FROM bronze_countries
    WHERE iso2 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY iso2, ingested_time
        ORDER BY iso3 DESC NULLS LAST, iso_num DESC NULLS LAST, country DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY iso2 ORDER BY ingested_time)
    QUALIFY row_number() OVER w = 1
         OR iso3 IS DISTINCT FROM lag(iso3) OVER w
         OR iso_num IS DISTINCT FROM lag(iso_num) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w
)
SELECT iso2, row_number() OVER w AS version_no, iso3, iso_num, country,
       ingested_time AS valid_from, lead(ingested_time) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY iso2 ORDER BY ingested_time)
