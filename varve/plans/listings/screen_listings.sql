SELECT line_id, feed, regexp_replace(l.symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS symbol,
       CASE WHEN l.symbol IS NULL THEN 'no_symbol'
            WHEN contains(l.symbol, '^') THEN 'caret'
            WHEN regexp_matches(security_name, 'warrant|rights|units', 'i') THEN 'derivative'
            WHEN industry = 'Blank Checks' THEN 'blank_check'
            WHEN market_cap IS NULL OR isnan(market_cap) OR market_cap <= 50000000 THEN 'small_cap'
            WHEN sector IS NULL OR industry IS NULL THEN 'unclassified'
            WHEN volume IS NULL OR volume <= 10000 THEN 'low_volume'
            ELSE 'kept' END AS verdict
FROM symbol_lists AS l
WHERE feed <> 'sp500'
