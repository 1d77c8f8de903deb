WITH lines AS (
    -- Latin-1 maps each byte to the code point of the same number.
    SELECT received_at,
           array_to_string([chr(('0x' || b)::INTEGER) FOR b IN regexp_extract_all(hex(raw_line), '..')], '')
               || ',' AS line
    FROM country_csv_lines
    WHERE line_no <> 1
), split AS (
    SELECT received_at,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){5}')
), decoded AS (
    SELECT received_at,
           [nullif(array_to_string(
                [CASE WHEN length(t) > 1 THEN chr(('0x' || t[3:])::INTEGER) ELSE t END
                 FOR t IN regexp_extract_all(f, '(?s)\\u[0-9a-fA-F]{4}|\\x[0-9a-fA-F]{2}|.')], ''), '')
            FOR f IN fields] AS field
    FROM split
), landed AS (
    SELECT field[1] AS iso2, field[2] AS iso3,
           CASE WHEN regexp_full_match(field[3], '[0-9]{1,9}(\.0)?') THEN field[3]::INTEGER END AS iso_num,
           field[4] AS country, field[5] AS country_common, received_at AS ingested_time,
           timezone('Asia/Bangkok', received_at)::DATE AS ingest_date
    FROM decoded
)
SELECT * FROM landed
