WITH dated AS (
    SELECT *, timezone('Asia/Bangkok', ingested_time)::DATE AS ingest_date,
           len(list_filter([iso2, iso3, iso_num::VARCHAR, country, country_common],
                           lambda v: v IS NULL)) AS null_count
    FROM bronze_countries
), staged AS (
    SELECT 1 AS step, 'read' AS stage, true AS stays, * FROM dated
    UNION ALL SELECT DISTINCT 2, 'deduplicated', true, * FROM dated
    UNION ALL SELECT DISTINCT 3, 'with_iso3', iso3 IS NOT NULL, * FROM dated
)
SELECT ingest_date, stage, count(*) FILTER (stays) AS row_count,
       coalesce(lag(row_count) OVER (PARTITION BY ingest_date ORDER BY step) - row_count, 0) AS removed_rows,
       count(DISTINCT ingested_time) FILTER (stays) AS load_count,
       coalesce(sum(null_count) FILTER (stays), 0)::BIGINT AS null_cells
FROM staged
GROUP BY ingest_date, step, stage
