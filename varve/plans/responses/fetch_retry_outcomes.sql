WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY feed, run_date, symbol ORDER BY fetched_at, response_id) AS try_no
    FROM (SELECT DISTINCT * FROM profile_responses)
), requests AS (
    SELECT feed, run_date,
           min(try_no::INTEGER) FILTER (
               try_no <= 3 AND error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
           ) AS answered_at_try
    FROM tries
    GROUP BY feed, run_date, symbol
)
SELECT feed, run_date, answered_at_try, count(*) AS symbol_count FROM requests GROUP BY ALL
