WITH objects AS (
    SELECT * FROM currency_files WHERE json_type(try_cast(json_text AS JSON)) = 'OBJECT'
), members AS (
    SELECT file_id, received_at, m.key AS code, m.value AS attributes, m.type
    FROM objects, json_each(try_cast(json_text AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY file_id, m.key ORDER BY m.id DESC) = 1
), entries AS (
    SELECT *, attributes ->> 'name' AS name FROM members
    QUALIFY bool_and(type = 'OBJECT') OVER (PARTITION BY file_id)
)
SELECT file_id, code AS currency_code, name AS currency_name, attributes ->> 'sign' AS currency_sign,
       CASE WHEN regexp_full_match(attributes ->> 'digits', '[0-9]{1,9}')
            THEN (attributes ->> 'digits')::INTEGER END AS digits,
       received_at AS ingested_time, timezone('Asia/Bangkok', received_at)::DATE AS ingest_date
FROM entries
