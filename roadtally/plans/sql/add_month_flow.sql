-- Gold once the November folder has supplied the night after 31 October.
SELECT
    2025 AS year,
    'September-October 2025' AS analysis_period,
    site.*,
    feed_averages.* EXCLUDE (feed, site)
FROM feed_averages
WHERE feed = 'with_november'
