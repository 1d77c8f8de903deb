WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_snapshot WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), changes AS (
    SELECT * FROM source AS s
    WHERE NOT EXISTS (FROM dim_customer AS d WHERE d.customer_id = s.customer_id)
       OR EXISTS (FROM dim_customer AS d WHERE d.customer_id = s.customer_id
                  AND is_current AND d.datetime_updated < s.datetime_updated
                  AND (d.email IS DISTINCT FROM s.email OR d.first_name IS DISTINCT FROM s.first_name))
)
SELECT d.* REPLACE (coalesce(s.datetime_updated, valid_to) AS valid_to,
                    is_current AND s.customer_id IS NULL AS is_current)
FROM dim_customer AS d LEFT JOIN changes AS s ON d.customer_id = s.customer_id AND is_current
UNION ALL
SELECT *, datetime_updated, NULL, true, true FROM changes
