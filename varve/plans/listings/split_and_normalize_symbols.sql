SELECT line_id, feed,
       replace(regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '.', '-') AS clean_symbol,
       CASE WHEN contains(symbol, '^') THEN 'removed' ELSE 'kept' END AS list_name,
       clean_symbol <> symbol AS was_changed
FROM symbol_lists
WHERE symbol IS NOT NULL
