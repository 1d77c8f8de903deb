WITH members AS (
    SELECT feed, list_date, regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS clean,
           first(security_name ORDER BY line_id) AS name
    FROM symbol_lists
    WHERE clean <> ''
    GROUP BY ALL
), steps AS (
    SELECT feed, list_date AS later, lag(list_date) OVER (PARTITION BY feed ORDER BY list_date) AS earlier
    FROM (SELECT DISTINCT feed, list_date FROM symbol_lists)
    QUALIFY earlier IS NOT NULL
)
SELECT feed, later AS list_date, clean AS symbol,
       CASE WHEN o.list_date IS NULL THEN 'added' WHEN n.list_date IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_type,
       o.name AS old_name, n.name AS new_name, earlier AS previous_date
FROM (FROM steps JOIN members USING (feed) WHERE list_date = earlier) AS o
FULL JOIN (FROM steps JOIN members USING (feed) WHERE list_date = later) AS n
    USING (feed, later, earlier, clean)
WHERE o.list_date IS NULL OR n.list_date IS NULL OR o.name IS DISTINCT FROM n.name
