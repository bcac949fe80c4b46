-- Straight-line flows for gaps of one to three slots on the grid.
WITH known AS (
    SELECT site, timestamp, avg(total_flow) AS flow
    FROM usable
    WHERE epoch_us(timestamp) % 300000000 = 0
    GROUP BY site, timestamp
),
pairs AS (
    SELECT
        *,
        lead(flow) OVER in_order AS next_flow,
        date_diff('minute', timestamp, lead(timestamp) OVER in_order) // 5 AS steps
    FROM known
    WINDOW in_order AS (PARTITION BY site ORDER BY timestamp)
),
holes AS (SELECT *, unnest(range(1, steps)) AS step FROM pairs WHERE steps BETWEEN 2 AND 4)
SELECT
    timestamp + to_minutes(5 * step) AS timestamp,
    site.*,
    flow + (next_flow - flow) * step / steps AS filled_flow,
    (steps - 1)::INT AS gap_slots
FROM holes
