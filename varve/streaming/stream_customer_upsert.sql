SELECT customer_id, change_id, email, first_name, datetime_updated
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY datetime_updated DESC, change_id DESC) = 1
    AND NOT is_deleted
