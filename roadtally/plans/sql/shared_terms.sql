-- Terms that the other statements build on. A site is a struct, so that its nulls compare equal.
-- `feed` says which deliveries a row belongs to: the first ones, less one, or with later ones.
WITH deliveries AS NOT MATERIALIZED (
    SELECT unnest(['first', 'with_late', 'with_november', 'with_both']) AS feed, *
    FROM station_readings
    UNION ALL BY NAME
    SELECT 'after_withdrawal' AS feed, * FROM station_readings
    WHERE delivered_at::DATE != DATE '2025-10-01'
    UNION ALL BY NAME
    SELECT unnest(['with_late', 'with_both']) AS feed, * FROM late_readings
    UNION ALL BY NAME
    SELECT unnest(['with_november', 'with_both']) AS feed, * FROM november_readings
),
labelled_deliveries AS NOT MATERIALIZED (
    SELECT
        *,
        struct_pack(station, district, freeway, direction_of_travel, lane_type, station_length)
            AS site,
        (timestamp - INTERVAL 3 HOUR)::DATE AS service_date,
        CASE
            WHEN timestamp::TIME < TIME '03:00:00' THEN 'EV'
            WHEN timestamp::TIME < TIME '06:00:00' THEN 'EA'
            WHEN timestamp::TIME < TIME '09:00:00' THEN 'AM'
            WHEN timestamp::TIME < TIME '15:30:00' THEN 'MD'
            WHEN timestamp::TIME < TIME '19:00:00' THEN 'PM'
            ELSE 'EV'
        END AS time_period,
        CASE
            WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN station IS NULL THEN 'no_station'
            WHEN samples IS NULL OR samples <= 0 THEN 'no_samples'
            WHEN total_flow IS NULL THEN 'no_flow'
        END AS reject_reason
    FROM deliveries
),
labelled AS (SELECT * FROM labelled_deliveries WHERE feed = 'first'),
usable AS (SELECT * FROM labelled WHERE reject_reason IS NULL),
holidays AS (
    SELECT holiday_date_string::DATE AS holiday_date, holiday_name, holiday_type FROM holiday_list
),
weekdays AS (
    SELECT day::DATE AS service_date
    FROM generate_series(DATE '2025-09-01', DATE '2025-10-31', INTERVAL 1 DAY) AS calendar(day)
    WHERE isodow(day) <= 5
),
study_dates AS (
    SELECT * FROM weekdays WHERE service_date NOT IN (SELECT holiday_date FROM holidays)
),
feed_days AS NOT MATERIALIZED (
    SELECT
        feed,
        service_date,
        site,
        sum(total_flow) AS count_day,
        sum(if(time_period = 'EA', total_flow, 0)) AS count_ea,
        sum(if(time_period = 'AM', total_flow, 0)) AS count_am,
        sum(if(time_period = 'MD', total_flow, 0)) AS count_md,
        sum(if(time_period = 'PM', total_flow, 0)) AS count_pm,
        sum(if(time_period = 'EV', total_flow, 0)) AS count_ev,
        sum(samples)::BIGINT AS samples_day,
        sum(if(time_period = 'EA', samples, 0))::DOUBLE AS samples_ea,
        sum(if(time_period = 'AM', samples, 0))::DOUBLE AS samples_am,
        sum(if(time_period = 'MD', samples, 0))::DOUBLE AS samples_md,
        sum(if(time_period = 'PM', samples, 0))::DOUBLE AS samples_pm,
        sum(if(time_period = 'EV', samples, 0))::DOUBLE AS samples_ev,
        count(DISTINCT timestamp) AS periods_day,
        count(DISTINCT timestamp) FILTER (time_period = 'EA') AS periods_ea,
        count(DISTINCT timestamp) FILTER (time_period = 'AM') AS periods_am,
        count(DISTINCT timestamp) FILTER (time_period = 'MD') AS periods_md,
        count(DISTINCT timestamp) FILTER (time_period = 'PM') AS periods_pm,
        count(DISTINCT timestamp) FILTER (time_period = 'EV') AS periods_ev,
        avg(percent_observed) AS average_percent_observed,
        min(percent_observed) AS minimum_percent_observed,
        min(timestamp) AS first_timestamp,
        max(timestamp) AS last_timestamp,
        [periods_ea, periods_am, periods_md, periods_pm, periods_ev] = [36, 36, 78, 42, 96]
            AS is_complete
    FROM labelled_deliveries
    WHERE reject_reason IS NULL
    GROUP BY feed, service_date, site
),
feed_kept_days AS NOT MATERIALIZED (
    SELECT * EXCLUDE (is_complete)
    FROM feed_days
    WHERE is_complete AND service_date IN (SELECT service_date FROM study_dates)
),
feed_averages AS NOT MATERIALIZED (
    SELECT
        feed,
        site,
        round(sum(count_day * samples_day) / sum(samples_day))::BIGINT AS count_day,
        round(sum(count_ea * samples_ea) / sum(samples_ea))::BIGINT AS count_ea,
        round(sum(count_am * samples_am) / sum(samples_am))::BIGINT AS count_am,
        round(sum(count_md * samples_md) / sum(samples_md))::BIGINT AS count_md,
        round(sum(count_pm * samples_pm) / sum(samples_pm))::BIGINT AS count_pm,
        round(sum(count_ev * samples_ev) / sum(samples_ev))::BIGINT AS count_ev,
        count(DISTINCT service_date) AS number_of_weekdays,
        min(service_date) AS first_service_date,
        max(service_date) AS last_service_date
    FROM feed_kept_days
    GROUP BY feed, site
),
site_days AS (SELECT * EXCLUDE (feed) FROM feed_days WHERE feed = 'first'),
kept_days AS (SELECT * EXCLUDE (feed) FROM feed_kept_days WHERE feed = 'first'),
averages AS (SELECT * EXCLUDE (feed) FROM feed_averages WHERE feed = 'first'),
kept_periods AS (
    SELECT
        service_date,
        site,
        unnest(['DAY', 'EA', 'AM', 'MD', 'PM', 'EV']) AS time_period,
        unnest([count_day, count_ea, count_am, count_md, count_pm, count_ev]) AS flow,
        unnest([samples_day, samples_ea, samples_am, samples_md, samples_pm, samples_ev]) AS samples
    FROM kept_days
)
