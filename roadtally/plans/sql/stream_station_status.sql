-- Each station's activity, judged against the newest record of any station.
WITH activity AS (
    SELECT
        station,
        count(*) AS records,
        count(*) FILTER (reject_reason IS NULL) AS usable_records,
        max(timestamp) AS last_seen,
        max(timestamp) FILTER (reject_reason IS NULL) AS last_usable
    FROM labelled
    WHERE timestamp IS NOT NULL AND station IS NOT NULL
    GROUP BY station
)
SELECT
    *,
    CASE
        WHEN last_seen < max(last_seen) OVER () - INTERVAL 60 MINUTE THEN 'silent'
        WHEN last_usable IS NULL THEN 'unusable'
        WHEN last_usable < max(last_seen) OVER () - INTERVAL 60 MINUTE THEN 'unusable'
        ELSE 'ok'
    END AS status
FROM activity
