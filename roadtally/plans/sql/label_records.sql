-- Every row with a timestamp, placed in the calendar and in its service day.
SELECT
    timestamp,
    station,
    total_flow,
    timestamp::DATE AS calendar_date,
    (hour(timestamp) * 60 + minute(timestamp))::INT AS minute_of_day,
    service_date,
    year(service_date)::INT AS year,
    month(service_date)::INT AS month_number,
    monthname(service_date) AS month,
    dayname(service_date) AS day_of_week,
    time_period
FROM labelled
WHERE timestamp IS NOT NULL
