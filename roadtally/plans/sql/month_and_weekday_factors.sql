-- Usual over observed flow per district, month and day of the week.
WITH usual AS (SELECT site, avg(count_day) AS usual_count FROM kept_days GROUP BY site)
SELECT
    site.district,
    month(service_date)::INT AS month_number,
    dayname(service_date) AS day_of_week,
    count(*) AS site_days,
    sum(count_day) AS observed_flow,
    sum(usual_count) AS usual_flow,
    usual_flow / nullif(observed_flow, 0) AS factor
FROM kept_days JOIN usual USING (site)
GROUP BY site.district, month_number, day_of_week
