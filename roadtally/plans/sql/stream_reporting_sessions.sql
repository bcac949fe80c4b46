-- A station's usable records, split wherever more than thirty minutes pass.
WITH marked AS (
    SELECT
        station,
        timestamp,
        total_flow,
        timestamp - INTERVAL 30 MINUTE
            > lag(timestamp) OVER (PARTITION BY station ORDER BY timestamp) AS opens
    FROM usable
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station ORDER BY timestamp) AS session
    FROM marked
)
SELECT
    station,
    min(timestamp) AS session_start,
    max(timestamp) AS session_end,
    count(*) AS records,
    sum(total_flow) AS flow
FROM numbered
GROUP BY station, session
