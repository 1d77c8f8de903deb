WITH dated AS (
    SELECT feed, ingested_time, timezone('Asia/Bangkok', ingested_time)::DATE AS ingest_date
    FROM bronze_profiles
), span AS (
    SELECT generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY) FROM dated
), calendar AS (
    SELECT feed, unnest((FROM span))::DATE AS ingest_date FROM (SELECT DISTINCT feed FROM dated)
)
SELECT feed, ingest_date, count(DISTINCT ingested_time) AS load_count, count(ingested_time) AS row_count,
       CASE load_count WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'repeated' END AS status,
       (ingest_date - max(CASE WHEN load_count > 0 THEN ingest_date END)
                      OVER (PARTITION BY feed ORDER BY ingest_date))::INTEGER AS days_since_load
FROM calendar LEFT JOIN dated USING (feed, ingest_date)
GROUP BY feed, ingest_date
