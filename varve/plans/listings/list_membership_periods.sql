WITH calendar AS (
    SELECT *, lead(list_date) OVER (PARTITION BY feed ORDER BY list_date) AS next_date
    FROM (SELECT DISTINCT feed, list_date FROM symbol_lists)
), members AS (
    SELECT DISTINCT feed, list_date, next_date,
           replace(regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '.', '-') AS clean
    FROM symbol_lists JOIN calendar USING (feed, list_date)
    WHERE clean <> ''
), marked AS (
    SELECT *, lag(next_date) OVER w IS DISTINCT FROM list_date AS starts FROM members
    WINDOW w AS (PARTITION BY feed, clean ORDER BY list_date)
), runs AS (
    SELECT *, count_if(starts) OVER (PARTITION BY feed, clean ORDER BY list_date) AS run FROM marked
)
SELECT feed, clean AS symbol, min(list_date) AS first_date, max(list_date) AS last_date,
       count(*) AS list_count, last(next_date ORDER BY list_date) AS left_on, left_on IS NULL AS is_current
FROM runs
GROUP BY feed, clean, run
