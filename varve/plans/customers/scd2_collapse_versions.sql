WITH versions AS (
    SELECT DISTINCT customer_id, email, first_name, valid_from, valid_to FROM dim_customer
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w AS turn,
           lag(valid_to) OVER w IS DISTINCT FROM valid_from OR lag(email) OVER w IS DISTINCT FROM email
           OR lag(first_name) OVER w IS DISTINCT FROM first_name AS starts
    FROM versions
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY valid_from, valid_to NULLS LAST, email NULLS LAST, first_name NULLS LAST)
), runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY turn) AS version_no FROM marked
)
SELECT customer_id, version_no, email, first_name, first(valid_from ORDER BY turn) AS valid_from,
       last(valid_to ORDER BY turn) AS valid_to, count(*) AS merged_versions
FROM runs
GROUP BY ALL
