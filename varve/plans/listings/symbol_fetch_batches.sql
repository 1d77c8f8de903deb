SELECT line_id, feed, list_date,
       (row_number() OVER w - 1) // 50 + 1 AS batch_no,
       ((row_number() OVER w - 1) % 50 + 1)::INTEGER AS batch_position
FROM symbol_lists
WHERE symbol IS NOT NULL
WINDOW w AS (PARTITION BY feed, list_date ORDER BY line_id)
