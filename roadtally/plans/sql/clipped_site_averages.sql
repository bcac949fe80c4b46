-- Sigma clipping: the days left after each pass that removes something, and their average.
WITH RECURSIVE passes AS (
    SELECT site, count_day, samples_day, 0 AS pass FROM kept_days
    UNION ALL
    SELECT site, count_day, samples_day, pass + 1
    FROM (
        SELECT
            *,
            abs(count_day - avg(count_day) OVER days) > 2.5 * stddev_samp(count_day) OVER days
                AS is_extreme
        FROM passes
        WINDOW days AS (PARTITION BY site)
    )
    QUALIFY NOT is_extreme AND bool_or(is_extreme) OVER (PARTITION BY site)
),
remaining AS (SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY site))
SELECT
    unnest(site),
    pass AS rounds,
    number_of_weekdays - count(*) AS days_removed,
    count(*) AS days_left,
    round(sum(remaining.count_day * samples_day) / sum(samples_day))::BIGINT AS count_day
FROM remaining JOIN averages USING (site)
GROUP BY site, pass, number_of_weekdays
