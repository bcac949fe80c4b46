-- Kept days more than five median absolute deviations from their site's median.
WITH centres AS (SELECT site, median(count_day) AS median_count FROM kept_days GROUP BY site),
scales AS (
    SELECT site, median_count, median(abs(count_day - median_count)) AS median_deviation
    FROM kept_days JOIN centres USING (site)
    GROUP BY site, median_count
)
SELECT
    service_date,
    unnest(site),
    count_day,
    median_count,
    median_deviation,
    (count_day - median_count) / nullif(median_deviation, 0) AS score
FROM kept_days JOIN scales USING (site)
WHERE abs(count_day - median_count) > 5 * median_deviation
