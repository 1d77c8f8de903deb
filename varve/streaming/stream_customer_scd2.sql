WITH counted AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, datetime_updated ORDER BY change_id DESC) = 1
)
SELECT customer_id, datetime_updated AS valid_from, change_id, email, first_name,
       lead(datetime_updated) OVER (PARTITION BY customer_id ORDER BY datetime_updated) AS valid_to,
       valid_to IS NULL AS is_current
FROM counted
QUALIFY NOT is_deleted
