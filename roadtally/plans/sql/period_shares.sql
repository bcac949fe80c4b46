-- Each period's share and hourly rate per district and lane type.
WITH sums AS (
    SELECT site.district, site.lane_type, time_period, count(*) AS site_days, sum(flow) AS flow
    FROM kept_periods
    WHERE time_period <> 'DAY'
    GROUP BY ALL
),
lengths(time_period, hours) AS (VALUES ('EA', 3), ('AM', 3), ('MD', 6.5), ('PM', 3.5), ('EV', 8))
SELECT
    sums.*,
    flow / nullif(sum(flow) OVER (PARTITION BY district, lane_type), 0) AS share,
    flow / site_days / hours AS hourly_rate
FROM sums JOIN lengths USING (time_period)
