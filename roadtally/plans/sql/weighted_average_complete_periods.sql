-- Each span averaged over the study dates on which that span alone is complete.
SELECT
    unnest(site),
    round(
        sum(count_day * samples_day) FILTER (periods_day = 288)
        / sum(samples_day) FILTER (periods_day = 288)
    )::BIGINT AS count_day,
    round(
        sum(count_ea * samples_ea) FILTER (periods_ea = 36)
        / sum(samples_ea) FILTER (periods_ea = 36)
    )::BIGINT AS count_ea,
    round(
        sum(count_am * samples_am) FILTER (periods_am = 36)
        / sum(samples_am) FILTER (periods_am = 36)
    )::BIGINT AS count_am,
    round(
        sum(count_md * samples_md) FILTER (periods_md = 78)
        / sum(samples_md) FILTER (periods_md = 78)
    )::BIGINT AS count_md,
    round(
        sum(count_pm * samples_pm) FILTER (periods_pm = 42)
        / sum(samples_pm) FILTER (periods_pm = 42)
    )::BIGINT AS count_pm,
    round(
        sum(count_ev * samples_ev) FILTER (periods_ev = 96)
        / sum(samples_ev) FILTER (periods_ev = 96)
    )::BIGINT AS count_ev,
    count(*) FILTER (periods_day = 288) AS days_day,
    count(*) FILTER (periods_ea = 36) AS days_ea,
    count(*) FILTER (periods_am = 36) AS days_am,
    count(*) FILTER (periods_md = 78) AS days_md,
    count(*) FILTER (periods_pm = 42) AS days_pm,
    count(*) FILTER (periods_ev = 96) AS days_ev
FROM site_days JOIN study_dates USING (service_date)
GROUP BY site
