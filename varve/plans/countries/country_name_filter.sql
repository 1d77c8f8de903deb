-- DuckDB upper-cases letter by letter, so the sharp s is spelled out first.
SELECT iso2, iso3, country, upper(replace(country, 'ß', 'SS')) AS country_uppercase
FROM bronze_countries
WHERE iso3 IS NOT NULL AND contains(country_uppercase, 'A')
