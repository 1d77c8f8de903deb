WITH records AS (
    SELECT DISTINCT * FROM profile_responses
    WHERE error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT r.* EXCLUDE (payload), m.key AS key_name, m.type, m.value ->> '$' AS text
    FROM records AS r, json_each(try_cast(payload AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
), typed AS (
    SELECT DISTINCT feed, run_date, key_name,
           CASE WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
                WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM members
), keys AS (
    SELECT feed, run_date, key_name, coalesce(string_agg(kind, ',' ORDER BY kind), '') AS kinds
    FROM typed
    GROUP BY ALL
), steps AS (
    SELECT feed, run_date AS later, lag(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS earlier
    FROM (SELECT DISTINCT feed, run_date FROM records)
    QUALIFY earlier IS NOT NULL
)
SELECT feed, later AS run_date, key_name,
       CASE WHEN o.kinds IS NULL THEN 'added' WHEN n.kinds IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
       o.kinds AS old_types, n.kinds AS new_types
FROM (FROM steps JOIN keys USING (feed) WHERE run_date = earlier) AS o
FULL JOIN (FROM steps JOIN keys USING (feed) WHERE run_date = later) AS n USING (feed, later, key_name)
WHERE o.kinds IS DISTINCT FROM n.kinds
