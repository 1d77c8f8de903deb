WITH placed AS (
    SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows,
           count(valid_from) OVER (PARTITION BY customer_id, valid_from) AS rows_at_start,
           (SELECT min(valid_from) FROM dim_customer
            WHERE customer_id = d.customer_id AND valid_from > d.valid_from) AS next_start
    FROM dim_customer AS d
    WHERE customer_id IS NOT NULL
), checked AS (
    SELECT customer_id,
           current_rows = 0 AS no_current,
           is_current AND current_rows > 1 AS many_current,
           valid_from IS NULL AS missing_start,
           rows_at_start > 1 AS repeated_start,
           valid_to < valid_from AS backward,
           NOT is_current AND valid_to IS NULL AS open_history,
           coalesce(valid_to, 'infinity') > next_start AS overlap,
           valid_to < next_start AS gap
    FROM placed
)
SELECT customer_id, problem, count(*) AS row_count
FROM checked UNPIVOT (occurs FOR problem IN (COLUMNS(* EXCLUDE (customer_id))))
WHERE occurs
GROUP BY ALL
