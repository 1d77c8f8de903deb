WITH source AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY datetime_updated DESC, change_id DESC) = 1
), paired AS (
    SELECT t.*, s AS fresh, s.datetime_updated > coalesce(t.datetime_updated, '-infinity') AS is_newer
    FROM customer_snapshot AS t LEFT JOIN source AS s ON s.customer_id = t.customer_id
    WHERE t.customer_id IS NOT NULL
)
SELECT customer_id, email, first_name, datetime_updated, 'kept' AS merge_action
FROM paired WHERE is_newer IS NOT TRUE
UNION ALL
SELECT customer_id, fresh.email, fresh.first_name, fresh.datetime_updated, 'updated'
FROM paired WHERE is_newer AND NOT fresh.is_deleted
UNION ALL
SELECT customer_id, email, first_name, datetime_updated, 'inserted'
FROM source ANTI JOIN customer_snapshot USING (customer_id) WHERE NOT is_deleted
