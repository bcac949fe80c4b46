-- Site-days with a timestamp off the grid. The commonest offset is the day's clock.
WITH stamps AS (
    SELECT DISTINCT
        service_date,
        site,
        timestamp,
        time_period,
        (epoch_us(timestamp) % 300000000 + 300000000) % 300000000 / 1e6 AS offset_seconds
    FROM usable
),
clocks AS (
    SELECT
        service_date,
        site,
        offset_seconds,
        count(*) AS on_clock,
        max(offset_seconds) OVER site_day AS latest_offset,
        histogram(time_period) = MAP {'AM': 36, 'EA': 36, 'EV': 96, 'MD': 78, 'PM': 42} AS is_whole
    FROM stamps
    GROUP BY service_date, site, offset_seconds
    WINDOW site_day AS (PARTITION BY service_date, site)
    QUALIFY row_number() OVER (site_day ORDER BY on_clock DESC, offset_seconds) = 1
)
SELECT
    service_date,
    unnest(site),
    offset_seconds,
    periods_day AS timestamps,
    periods_day - on_clock AS strays,
    is_complete,
    is_whole AS is_complete_without_strays
FROM clocks JOIN site_days USING (service_date, site)
WHERE latest_offset > 0
