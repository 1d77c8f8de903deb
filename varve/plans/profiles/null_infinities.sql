WITH marked AS (
    SELECT *, ['Infinity', '-Infinity', 'inf', '-inf'] AS spellings,
           [feed, symbol, short_name, long_name, display_name, exchange_code, sector, industry,
            business_summary, city, country, currency, phone, fax, website] AS texts
    FROM bronze_profiles
)
SELECT record_id,
       CASE WHEN NOT list_contains(spellings, m.symbol) THEN m.symbol END AS symbol,
       CASE WHEN NOT list_contains(spellings, m.display_name) THEN m.display_name END AS display_name,
       CASE WHEN NOT list_contains(spellings, m.fax) THEN m.fax END AS fax,
       CASE WHEN isfinite(m.trailing_pe) THEN m.trailing_pe END AS trailing_pe,
       (len([t FOR t IN texts IF list_contains(spellings, t)])
        + CASE WHEN NOT isfinite(m.trailing_pe) THEN 1 ELSE 0 END)::INTEGER AS nulled_cells
FROM marked AS m
