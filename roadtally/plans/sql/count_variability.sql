-- The spread of each site's daily counts, for the whole day and each period.
SELECT
    unnest(site),
    time_period,
    count(*) AS days,
    min(flow) AS min_count,
    max(flow) AS max_count,
    avg(flow) AS mean_count,
    sum(flow * samples) / sum(samples) AS weighted_mean,
    stddev_samp(flow) AS stddev_count,
    stddev_samp(flow) / sqrt(count(*)) AS standard_error
FROM kept_periods
GROUP BY site, time_period
