SELECT feed, time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') AS window_start,
       count(*) AS response_count, count(error_text) AS error_count,
       count(*) FILTER (error_text LIKE '429%') AS throttled_count, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM profile_responses)
GROUP BY ALL
