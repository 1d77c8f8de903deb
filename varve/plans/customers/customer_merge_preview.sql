WITH source AS (
    SELECT customer_id, count(*) AS n, max(datetime_updated) AS updated
    FROM (SELECT DISTINCT * FROM customer_snapshot)
    GROUP BY customer_id
)
SELECT customer_id, coalesce(max(n), 0) AS source_rows, count(is_current) AS target_rows,
       count(*) FILTER (is_current) AS current_rows,
       CASE WHEN source_rows > 1 THEN 'reject'
            WHEN source_rows = 0 THEN 'deactivate'
            WHEN target_rows = 0 THEN 'insert'
            WHEN current_rows = 0 THEN 'closed_only'
            WHEN bool_or(is_current AND updated > datetime_updated) THEN 'new_version'
            WHEN bool_or(is_current AND updated < datetime_updated) THEN 'stale'
            ELSE 'unchanged' END AS planned_action
FROM source FULL JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
