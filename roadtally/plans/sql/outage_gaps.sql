-- Successive timestamps of a station that are more than five minutes apart.
WITH pairs AS (
    SELECT
        station,
        timestamp AS last_seen,
        lead(timestamp) OVER (PARTITION BY station ORDER BY timestamp) AS next_seen
    FROM (SELECT DISTINCT station, timestamp FROM usable)
)
SELECT
    *,
    (epoch_us(next_seen) - epoch_us(last_seen)) / 60000000 AS gap_minutes,
    ceil(gap_minutes / 5)::BIGINT - 1 AS missing_slots
FROM pairs
WHERE next_seen > last_seen + INTERVAL 5 MINUTE
