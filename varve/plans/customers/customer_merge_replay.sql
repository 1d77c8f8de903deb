-- Applies the arrival dates one after the other; each step holds the whole dimension.
WITH RECURSIVE daily AS (
    SELECT *, timezone('UTC', arrived_at)::DATE AS arrival, dense_rank() OVER (ORDER BY arrival) AS step
    FROM customer_changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, arrival ORDER BY datetime_updated DESC, change_id DESC) = 1
), last_step AS (
    SELECT coalesce(max(step), 0) FROM daily
), states AS (
    SELECT 0::BIGINT AS step, * FROM dim_customer
    UNION ALL (
        SELECT step, customer_id, email, first_name, datetime_updated, datetime_updated, NULL, true, true
        FROM daily ANTI JOIN dim_customer USING (customer_id)
        WHERE NOT is_deleted
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY step) = 1
    )
    UNION ALL (
        WITH paired AS (
            SELECT d.*, c AS change,
                   coalesce(is_current AND NOT is_deleted AND d.datetime_updated < c.datetime_updated, false)
                       AS closes
            FROM states AS d LEFT JOIN daily AS c ON c.step = d.step + 1 AND c.customer_id = d.customer_id
            WHERE d.step < (FROM last_step)
        )
        SELECT step + 1, customer_id, email, first_name, datetime_updated, valid_from,
               if(closes, change.datetime_updated, valid_to), is_current AND NOT closes,
               is_active AND change.is_deleted IS NOT TRUE
        FROM paired
        UNION ALL
        SELECT DISTINCT step + 1, customer_id, change.email, change.first_name,
               change.datetime_updated, change.datetime_updated, NULL, true, true
        FROM paired
        WHERE closes
    )
)
SELECT * EXCLUDE (step) FROM states WHERE step = (FROM last_step)
