-- Each direction's share of a freeway's mean mainline count per period.
WITH directions AS (
    SELECT
        site.district,
        site.freeway,
        time_period,
        site.direction_of_travel,
        count(*) AS site_days,
        avg(flow) AS mean_count
    FROM kept_periods
    WHERE time_period <> 'DAY' AND site.freeway IS NOT NULL AND site.lane_type = 'ML'
        AND site.direction_of_travel IN ('N', 'S', 'E', 'W')
    GROUP BY ALL
)
SELECT
    *,
    mean_count / nullif(sum(mean_count) OVER road, 0) AS share,
    mean_count = max(mean_count) OVER road AS is_peak
FROM directions
WINDOW road AS (PARTITION BY district, freeway, time_period)
