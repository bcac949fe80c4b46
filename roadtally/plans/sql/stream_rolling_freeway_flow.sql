-- Mainline flow per road in hour-long windows that start every quarter-hour.
WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM usable
    WHERE lane_type = 'ML'
)
SELECT
    freeway,
    direction_of_travel,
    window_start,
    window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS records,
    sum(total_flow) AS flow,
    12 * flow / records AS hourly_rate
FROM placed
GROUP BY freeway, direction_of_travel, window_start
