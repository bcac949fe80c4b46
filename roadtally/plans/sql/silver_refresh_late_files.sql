-- Site-days that the late files bring into silver, change there or take out of it.
WITH refreshed AS (SELECT * FROM feed_kept_days WHERE feed = 'with_late'),
touched AS (
    SELECT DISTINCT
        (timestamp - INTERVAL 3 HOUR)::DATE AS service_date,
        struct_pack(station, district, freeway, direction_of_travel, lane_type, station_length)
            AS site,
        true AS has_late_record
    FROM late_readings
    WHERE samples > 0 AND total_flow IS NOT NULL
),
changes AS (
    SELECT
        service_date,
        site,
        CASE
            WHEN kept_days.count_day IS NULL THEN 'insert'
            WHEN refreshed.count_day IS NULL THEN 'delete'
            WHEN has_late_record THEN 'update'
        END AS change_type,
        kept_days.count_day AS old_count_day,
        refreshed.count_day AS new_count_day,
        kept_days.samples_day AS old_samples_day,
        refreshed.samples_day AS new_samples_day
    FROM kept_days
    FULL JOIN refreshed USING (service_date, site)
    LEFT JOIN touched USING (service_date, site)
)
SELECT service_date, site.*, changes.* EXCLUDE (service_date, site)
FROM changes
WHERE change_type IS NOT NULL
