WITH source AS (
    SELECT *, customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) > 1 AS is_rejected
    FROM (SELECT DISTINCT * FROM customer_snapshot)
), paired AS (
    SELECT d.*, s AS fresh,
           coalesce(is_current AND s.datetime_updated > d.datetime_updated, false) AS is_outdated,
           NOT EXISTS (FROM source WHERE customer_id = d.customer_id) AS has_vanished
    FROM dim_customer AS d LEFT JOIN source AS s ON s.customer_id = d.customer_id AND NOT is_rejected
)
SELECT customer_id, email, first_name, datetime_updated, valid_from,
       CASE WHEN is_outdated THEN fresh.datetime_updated
            WHEN has_vanished AND valid_to IS NULL THEN TIMESTAMPTZ '2026-03-15 00:00:00+00'
            ELSE valid_to END AS valid_to,
       is_current AND NOT is_outdated AS is_current, is_active AND NOT has_vanished AS is_active
FROM paired
UNION ALL
SELECT customer_id, fresh.email, fresh.first_name, fresh.datetime_updated, fresh.datetime_updated, NULL, true, true
FROM paired
WHERE is_outdated
UNION ALL
SELECT customer_id, email, first_name, datetime_updated, datetime_updated, NULL, true, true
FROM source ANTI JOIN dim_customer USING (customer_id)
WHERE NOT is_rejected
