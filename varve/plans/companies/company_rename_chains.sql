WITH RECURSIVE pointers AS (
    SELECT previous_name AS former_name,
           first(company_fullname ORDER BY name_change_date DESC NULLS LAST, company_fullname DESC) AS next_name
    FROM dim_company
    WHERE previous_name <> company_fullname
    GROUP BY previous_name
), walks (former_name, reached, passed) AS (
    SELECT former_name, next_name, [former_name] FROM pointers
    UNION ALL
    SELECT w.former_name, p.next_name, list_append(passed, reached)
    FROM walks AS w JOIN pointers AS p ON p.former_name = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT former_name FROM pointers)
)
SELECT former_name, next_name, reached AS final_name, len(passed) AS hops, reached IS NULL AS in_loop
FROM pointers LEFT JOIN ends USING (former_name)
