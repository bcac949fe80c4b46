-- Averages over the complete non-holiday days that each analysis period takes.
SELECT
    analysis_period,
    unnest(site),
    round(sum(count_day * samples_day) / sum(samples_day))::BIGINT AS count_day,
    round(sum(count_ea * samples_ea) / sum(samples_ea))::BIGINT AS count_ea,
    round(sum(count_am * samples_am) / sum(samples_am))::BIGINT AS count_am,
    round(sum(count_md * samples_md) / sum(samples_md))::BIGINT AS count_md,
    round(sum(count_pm * samples_pm) / sum(samples_pm))::BIGINT AS count_pm,
    round(sum(count_ev * samples_ev) / sum(samples_ev))::BIGINT AS count_ev,
    count(*) AS number_of_days
FROM site_days
JOIN study_windows
    ON service_date BETWEEN first_date AND last_date
    AND list_contains(days_of_week, dayname(service_date))
WHERE is_complete AND service_date NOT IN (SELECT holiday_date FROM holidays)
GROUP BY analysis_period, site
