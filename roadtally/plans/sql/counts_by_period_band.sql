-- Averages per time band over the study dates on which the band is complete.
WITH timed AS (
    SELECT *, hour(timestamp) * 60 + minute(timestamp) AS minute_of_day
    FROM usable JOIN study_dates USING (service_date)
),
band_days AS (
    SELECT band_id, scheme, band_name, site, sum(total_flow) AS flow, sum(samples) AS samples
    FROM timed
    JOIN period_bands ON if(
        start_minute < end_minute,
        minute_of_day >= start_minute AND minute_of_day < end_minute,
        minute_of_day >= start_minute OR minute_of_day < end_minute
    )
    GROUP BY band_id, scheme, band_name, start_minute, end_minute, site, service_date
    HAVING count(DISTINCT timestamp) * 5 = (end_minute - start_minute + 1440) % 1440
)
SELECT
    band_id,
    scheme,
    band_name,
    unnest(site),
    count(*) AS number_of_days,
    round(sum(flow * samples) / sum(samples))::BIGINT AS average_count
FROM band_days
GROUP BY band_id, scheme, band_name, site
