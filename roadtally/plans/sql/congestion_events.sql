-- Connected sets of slow five-minute cells. Every cell without a slow predecessor spreads its name
-- as far as cells touch, and each cell takes the least name that reaches it.
WITH RECURSIVE timed AS (SELECT * FROM usable WHERE avg_speed > 0),
entries AS (
    SELECT * FROM station_inventory
    WHERE valid_from <= DATE '2025-10-31'
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY valid_from DESC, entry_id DESC) = 1
),
placed AS (
    SELECT
        station, freeway, direction_of_travel, postmile,
        row_number() OVER (PARTITION BY freeway, direction_of_travel ORDER BY postmile, station)
            AS place
    FROM entries
    WHERE lane_type = 'ML' AND freeway IS NOT NULL AND direction_of_travel IS NOT NULL
        AND postmile IS NOT NULL AND station IN (SELECT station FROM timed)
),
slow AS (
    SELECT placed.*, time_bucket(INTERVAL 5 MINUTE, timestamp) AS opens, min(avg_speed) AS speed
    FROM timed JOIN placed USING (station)
    GROUP BY ALL
    HAVING speed < 35
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY opens, station) AS cell FROM slow),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other, minutes
    FROM numbered AS a, (VALUES (0, 5), (0, -5), (1, 0), (-1, 0)) AS steps(places, minutes),
        numbered AS b
    WHERE a.freeway = b.freeway AND a.direction_of_travel = b.direction_of_travel
        AND a.place + places = b.place AND a.opens + to_minutes(minutes) = b.opens
),
reached AS (
    SELECT cell, cell AS origin FROM numbered
    WHERE cell NOT IN (SELECT cell FROM touching WHERE minutes < 0)
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell) WHERE other > origin
)
SELECT
    freeway,
    direction_of_travel,
    arg_min(station, cell) AS first_station,
    min(opens) AS event_start,
    max(opens) + INTERVAL 5 MINUTE AS event_end,
    count(*) AS cells,
    count(DISTINCT station) AS stations,
    min(postmile) AS min_postmile,
    max(postmile) AS max_postmile,
    min(speed) AS min_speed
FROM numbered JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY freeway, direction_of_travel, origin
