-- Successive mainline stations of a road, and the ramp counts strictly between them.
WITH counts AS (SELECT site.station, avg(count_day) AS flow FROM kept_days GROUP BY ALL),
entries AS (
    SELECT station, freeway, direction_of_travel, lane_type, postmile
    FROM station_inventory
    WHERE valid_from <= DATE '2025-10-31'
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY valid_from DESC, entry_id DESC) = 1
),
stations AS (
    SELECT *, if(direction_of_travel IN ('S', 'W'), -1, 1) AS heading
    FROM entries JOIN counts USING (station)
    WHERE freeway IS NOT NULL AND direction_of_travel IS NOT NULL AND postmile IS NOT NULL
),
pairs AS (
    SELECT
        *,
        lead(station) OVER along AS next_station,
        lead(flow) OVER along AS next_flow,
        lead(postmile) OVER along AS next_postmile
    FROM stations
    WHERE lane_type = 'ML'
    WINDOW along AS (
        PARTITION BY freeway, direction_of_travel ORDER BY heading * postmile, heading * station
    )
)
SELECT
    pairs.freeway,
    pairs.direction_of_travel,
    pairs.station AS upstream_station,
    next_station AS downstream_station,
    pairs.flow AS upstream_count,
    next_flow AS downstream_count,
    coalesce(sum(ramps.flow) FILTER (ramps.lane_type = 'OR'), 0) AS on_flow,
    coalesce(sum(ramps.flow) FILTER (ramps.lane_type = 'FR'), 0) AS off_flow,
    pairs.flow + on_flow - off_flow AS expected_count
FROM pairs
LEFT JOIN stations AS ramps
    ON ramps.freeway = pairs.freeway
    AND ramps.direction_of_travel = pairs.direction_of_travel
    AND ramps.postmile > least(pairs.postmile, next_postmile)
    AND ramps.postmile < greatest(pairs.postmile, next_postmile)
WHERE next_station IS NOT NULL
GROUP BY
    pairs.freeway, pairs.direction_of_travel, pairs.station, next_station, pairs.flow, next_flow
