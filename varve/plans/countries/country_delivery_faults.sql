WITH lines AS (
    -- Latin-1 maps each byte to the code point of the same number.
    SELECT file_id, received_at,
           array_to_string([chr(('0x' || b)::INTEGER) FOR b IN regexp_extract_all(hex(raw_line), '..')], '')
               || ',' AS line,
           regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') AS is_csv,
           regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){5}') AS is_accepted
    FROM country_csv_lines
    WHERE line_no <> 1 AND octet_length(raw_line) > 0
)
SELECT file_id, min(received_at) AS received_at,
       count(*) FILTER (is_accepted) AS accepted_lines,
       count(*) FILTER (NOT is_csv) AS misplaced_quote_lines,
       count(*) FILTER (is_csv AND NOT is_accepted) AS wrong_field_count_lines
FROM lines
GROUP BY file_id
