WITH objects AS (
    SELECT * FROM currency_files WHERE json_type(try_cast(json_text AS JSON)) = 'OBJECT'
), members AS (
    SELECT file_id, received_at, m.key AS code, m.value AS attributes, m.type
    FROM objects, json_each(try_cast(json_text AS JSON)) AS m
    QUALIFY row_number() OVER (PARTITION BY file_id, m.key ORDER BY m.id DESC) = 1
), entries AS (
    SELECT *, attributes ->> 'name' AS name FROM members
    QUALIFY bool_and(type = 'OBJECT') OVER (PARTITION BY file_id)
), latest AS (
    SELECT code, name, received_at FROM entries
    WHERE length(name) <= 30 AND length(code) <= 10
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY received_at DESC, file_id DESC) = 1
), changes AS (
    SELECT *, row_number() OVER (ORDER BY code) AS number FROM latest
    WHERE NOT EXISTS (FROM dim_currency WHERE currency_iso_code = code)
       OR EXISTS (FROM dim_currency WHERE currency_iso_code = code AND is_current AND created_at < received_at)
), highest AS (
    SELECT coalesce(max(try_cast(currency_key AS BIGINT)), 0) FROM dim_currency
    WHERE regexp_full_match(currency_key, '[0-9]+')
)
SELECT d.* REPLACE (
    is_current AND code IS NULL AS is_current,
    CASE WHEN code IS NULL THEN expiry_date ELSE TIMESTAMPTZ '2026-03-15 00:00:00+00' END AS expiry_date)
FROM dim_currency AS d LEFT JOIN changes ON currency_iso_code = code AND is_current
UNION ALL
SELECT printf('%04d', number + (FROM highest)), name, code, received_at, received_at,
       true, TIMESTAMPTZ '2026-03-15 00:00:00+00', NULL
FROM changes
