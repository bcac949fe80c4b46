-- The averages from one usable version of each reading.
WITH versions AS (
    SELECT *
    FROM labelled_deliveries JOIN study_dates USING (service_date)
    WHERE feed = 'with_late' AND reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, timestamp ORDER BY delivered_at DESC, samples DESC, total_flow DESC
    ) = 1
),
days AS (
    SELECT
        service_date,
        site,
        sum(total_flow) AS count_day,
        sum(total_flow) FILTER (time_period = 'EA') AS count_ea,
        sum(total_flow) FILTER (time_period = 'AM') AS count_am,
        sum(total_flow) FILTER (time_period = 'MD') AS count_md,
        sum(total_flow) FILTER (time_period = 'PM') AS count_pm,
        sum(total_flow) FILTER (time_period = 'EV') AS count_ev,
        sum(samples) AS samples_day,
        sum(samples) FILTER (time_period = 'EA') AS samples_ea,
        sum(samples) FILTER (time_period = 'AM') AS samples_am,
        sum(samples) FILTER (time_period = 'MD') AS samples_md,
        sum(samples) FILTER (time_period = 'PM') AS samples_pm,
        sum(samples) FILTER (time_period = 'EV') AS samples_ev
    FROM versions
    GROUP BY service_date, site
    HAVING count(*) FILTER (time_period = 'EA') = 36
        AND count(*) FILTER (time_period = 'AM') = 36
        AND count(*) FILTER (time_period = 'MD') = 78
        AND count(*) FILTER (time_period = 'PM') = 42
        AND count(*) FILTER (time_period = 'EV') = 96
)
SELECT
    unnest(site),
    round(sum(count_day * samples_day) / sum(samples_day))::BIGINT AS count_day,
    round(sum(count_ea * samples_ea) / sum(samples_ea))::BIGINT AS count_ea,
    round(sum(count_am * samples_am) / sum(samples_am))::BIGINT AS count_am,
    round(sum(count_md * samples_md) / sum(samples_md))::BIGINT AS count_md,
    round(sum(count_pm * samples_pm) / sum(samples_pm))::BIGINT AS count_pm,
    round(sum(count_ev * samples_ev) / sum(samples_ev))::BIGINT AS count_ev,
    count(*) AS number_of_weekdays,
    min(service_date) AS first_service_date,
    max(service_date) AS last_service_date
FROM days
GROUP BY site
