-- Each site's weighted mean, and the plain mean of its weighted means per day of the week.
WITH by_weekday AS (
    SELECT
        site,
        count(*) AS days,
        sum(samples_day) AS weight,
        sum(count_day * samples_day) / sum(samples_day) AS mean
    FROM kept_days
    GROUP BY site, isodow(service_date)
)
SELECT
    unnest(site),
    count(*) AS days_of_week,
    min(days) AS fewest_days,
    max(days) AS most_days,
    sum(mean * weight) / sum(weight) AS weighted_mean,
    avg(mean) AS balanced_mean
FROM by_weekday
GROUP BY site
