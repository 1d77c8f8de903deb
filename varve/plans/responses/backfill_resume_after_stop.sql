SELECT run_date,
       CASE WHEN row_number() OVER (ORDER BY run_date) <= count(*) OVER () // 2 THEN 1 ELSE 2 END
           AS finished_in_run,
       count(DISTINCT response_id) FILTER (error_text IS NULL AND payload IS NOT NULL) AS stored_rows,
       count(DISTINCT symbol) FILTER (error_text IS NULL AND payload IS NOT NULL) AS symbol_count
FROM profile_responses
GROUP BY run_date
