-- Each site's daily average with residual travel days let back in, and without.
WITH edited AS (
    SELECT
        site,
        round(sum(count_day * samples_day) / sum(samples_day))::BIGINT AS count_day,
        count(*) AS number_of_weekdays
    FROM site_days JOIN weekdays USING (service_date)
    WHERE is_complete
        AND service_date NOT IN (SELECT holiday_date FROM holidays WHERE holiday_type <> 'Residual')
    GROUP BY site
)
SELECT
    unnest(site),
    edited.count_day,
    edited.number_of_weekdays,
    averages.count_day AS old_count_day,
    coalesce(averages.number_of_weekdays, 0) AS old_number_of_weekdays
FROM edited LEFT JOIN averages USING (site)
