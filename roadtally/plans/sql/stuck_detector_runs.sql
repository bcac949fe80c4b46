-- Runs of twelve or more equal values, each five minutes after the one before.
WITH slots AS (
    SELECT site, timestamp, max(total_flow) AS flow FROM usable GROUP BY site, timestamp
),
marked AS (
    SELECT
        *,
        flow IS DISTINCT FROM lag(flow) OVER in_order
            OR timestamp <> lag(timestamp) OVER in_order + INTERVAL 5 MINUTE AS opens
    FROM slots
    WINDOW in_order AS (PARTITION BY site ORDER BY timestamp)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site ORDER BY timestamp) AS run FROM marked
)
SELECT
    unnest(site),
    min(timestamp) AS run_start,
    max(timestamp) AS run_end,
    count(*) AS slots,
    flow AS stuck_flow
FROM numbered
GROUP BY site, run, flow
HAVING count(*) >= 12
