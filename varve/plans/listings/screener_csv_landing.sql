SELECT line_id, nullif(feed, '') AS feed, list_date, nullif(symbol, '') AS symbol,
       nullif(security_name, '') AS security_name,
       CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap, volume,
       nullif(sector, '') AS sector, nullif(industry, '') AS industry
FROM symbol_lists
