-- Complete site-days on study dates, with calendar names.
SELECT
    service_date,
    year(service_date)::INT AS year,
    monthname(service_date) AS month,
    month(service_date)::INT AS month_number,
    dayname(service_date) AS day_of_week,
    site.*,
    kept_days.* EXCLUDE (service_date, site)
FROM kept_days
