WITH events AS (
    SELECT customer_id, valid_from, email, first_name, NULL AS change_id, false AS is_deleted
    FROM dim_customer
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    UNION ALL
    SELECT customer_id, datetime_updated, email, first_name, change_id, is_deleted FROM customer_changes
), survivors AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from
        ORDER BY change_id DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST) = 1
)
SELECT customer_id, valid_from, email, first_name,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current,
       NOT first_value(is_deleted) OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS is_active
FROM survivors
QUALIFY NOT is_deleted
