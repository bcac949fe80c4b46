-- Each site's averages without the withdrawn delivery, beside its daily figures from before.
WITH refreshed AS (SELECT * FROM feed_averages WHERE feed = 'after_withdrawal')
SELECT
    unnest(site),
    refreshed.count_day,
    refreshed.count_ea,
    refreshed.count_am,
    refreshed.count_md,
    refreshed.count_pm,
    refreshed.count_ev,
    coalesce(refreshed.number_of_weekdays, 0) AS number_of_weekdays,
    averages.count_day AS old_count_day,
    coalesce(averages.number_of_weekdays, 0) AS old_number_of_weekdays
FROM averages FULL JOIN refreshed USING (site)
