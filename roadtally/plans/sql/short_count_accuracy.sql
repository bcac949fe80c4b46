-- Every stretch of 1, 2, 3, 5 or 10 successive kept days against the site's other days.
WITH numbered AS (
    SELECT site, count_day, row_number() OVER (PARTITION BY site ORDER BY service_date) AS number
    FROM kept_days
),
stretches AS (
    SELECT site, number AS first, unnest([1, 2, 3, 5, 10]) AS days_counted FROM numbered
),
sides AS (
    SELECT *, number - first BETWEEN 0 AND days_counted - 1 AS is_counted
    FROM stretches JOIN numbered USING (site)
),
trials AS (
    SELECT
        site.lane_type,
        days_counted,
        sum(count_day) FILTER (is_counted) * count(*) FILTER (NOT is_counted) AS short,
        sum(count_day) FILTER (NOT is_counted) * days_counted AS long
    FROM sides
    GROUP BY site, first, days_counted
    HAVING count(*) FILTER (is_counted) = days_counted AND count(*) >= 2 * days_counted AND long > 0
)
SELECT
    lane_type,
    days_counted,
    count(*) AS trials,
    avg(abs(short / long - 1)) AS mean_error,
    sqrt(avg(pow(short / long - 1, 2))) AS rms_error,
    count(*) FILTER (20 * abs(short - long) <= long) / count(*) AS share_tolerated
FROM trials
GROUP BY lane_type, days_counted
