-- Each site's weighted average count per clock hour of its kept days.
WITH day_hours AS (
    SELECT
        site, hour(timestamp)::INT AS hour_of_day, sum(total_flow) AS flow, sum(samples) AS weight
    FROM usable SEMI JOIN kept_days USING (service_date, site)
    GROUP BY site, service_date, hour_of_day
),
hours AS (
    SELECT site, hour_of_day, count(*) AS days, sum(flow * weight) / sum(weight) AS average_count
    FROM day_hours
    GROUP BY site, hour_of_day
)
SELECT
    site.*,
    hour_of_day,
    days,
    average_count,
    average_count / nullif(sum(average_count) OVER (PARTITION BY site), 0) AS share
FROM hours
