-- Records, files and stations by the calendar days between reading and delivery.
SELECT
    district,
    (delivered_at::DATE - timestamp::DATE)::INT AS lag_days,
    count(*) AS records,
    count(DISTINCT (source_folder, source_file)) AS files,
    count(DISTINCT station) AS stations,
    sum(count(*)) OVER (PARTITION BY district ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY district) AS cumulative_share
FROM deliveries
WHERE feed = 'with_late' AND timestamp IS NOT NULL
GROUP BY district, lag_days
