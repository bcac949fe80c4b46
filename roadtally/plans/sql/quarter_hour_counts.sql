-- Counts per site and clock quarter-hour.
SELECT
    unnest(site),
    time_bucket(INTERVAL 15 MINUTE, timestamp) AS interval_start,
    service_date,
    time_period,
    sum(total_flow) AS flow,
    sum(samples)::BIGINT AS samples,
    count(DISTINCT timestamp) AS slots,
    slots = 3 AS is_complete
FROM usable
GROUP BY site, interval_start, service_date, time_period
