-- Vehicle miles over vehicle hours on the mainline, per road and period.
SELECT
    freeway,
    direction_of_travel,
    time_period,
    count(*) AS records,
    sum(total_flow * station_length) AS vehicle_miles,
    sum(total_flow * station_length / avg_speed) AS vehicle_hours,
    vehicle_miles / vehicle_hours AS speed
FROM usable JOIN study_dates USING (service_date)
WHERE lane_type = 'ML' AND total_flow > 0 AND station_length > 0 AND avg_speed > 0
GROUP BY freeway, direction_of_travel, time_period
