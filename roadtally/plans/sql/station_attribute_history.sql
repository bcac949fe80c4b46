-- Stretches of a station's reporting dates on each of which one site appears.
WITH numbered AS (
    SELECT
        site,
        timestamp,
        service_date,
        dense_rank() OVER (PARTITION BY station ORDER BY service_date)
            - dense_rank() OVER (PARTITION BY site ORDER BY service_date) AS spell,
        max(service_date) OVER (PARTITION BY station) AS station_last_date
    FROM labelled
    WHERE timestamp IS NOT NULL AND station IS NOT NULL
)
SELECT
    unnest(site),
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    count(DISTINCT service_date) AS days,
    count(*) AS records,
    bool_or(service_date = station_last_date) AS is_current
FROM numbered
GROUP BY site, spell
