-- Vehicle miles by district, freeway and direction, with subtotals and a grand total.
WITH sites AS (
    SELECT
        site.district,
        site.freeway,
        site.direction_of_travel,
        count(*) AS days,
        sum(site.station_length * count_day) AS miles,
        avg(site.station_length * count_day) AS mean_miles
    FROM kept_days
    WHERE site.station_length > 0
    GROUP BY site
)
SELECT
    (3 - grouping(district) - grouping(freeway) - grouping(direction_of_travel))::INT AS depth,
    district,
    freeway,
    direction_of_travel,
    count(*) AS sites,
    sum(days)::BIGINT AS site_days,
    sum(miles) AS total_miles,
    sum(mean_miles) AS weekday_miles
FROM sites
GROUP BY ROLLUP (district, freeway, direction_of_travel)
HAVING count(*) > 0
