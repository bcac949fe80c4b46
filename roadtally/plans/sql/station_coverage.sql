-- Study days with data and complete study days of every station that reports or is registered.
WITH stations AS (
    SELECT station, bool_or(reported) AS in_readings, bool_or(NOT reported) AS in_inventory
    FROM (
        SELECT station, true AS reported FROM station_readings
        UNION ALL
        SELECT station, false FROM station_inventory
    )
    WHERE station IS NOT NULL
    GROUP BY station
),
days AS (
    SELECT site.station, service_date, is_complete
    FROM site_days JOIN study_dates USING (service_date)
),
counted AS (
    SELECT
        station,
        in_readings,
        in_inventory,
        (SELECT count(*) FROM study_dates) AS study_days,
        count(DISTINCT service_date) AS days_with_data,
        count(DISTINCT service_date) FILTER (is_complete) AS complete_days
    FROM stations LEFT JOIN days USING (station)
    GROUP BY station, in_readings, in_inventory
)
SELECT *, complete_days / nullif(study_days, 0) AS coverage FROM counted
