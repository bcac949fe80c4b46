-- The averages after gaps of one to three slots are filled on the days that are not complete.
WITH known AS (
    SELECT site, timestamp, avg(total_flow) AS flow
    FROM usable
    WHERE epoch_us(timestamp) % 300000000 = 0
    GROUP BY site, timestamp
),
pairs AS (
    SELECT
        *,
        lead(flow) OVER in_order AS next_flow,
        date_diff('minute', timestamp, lead(timestamp) OVER in_order) // 5 AS steps
    FROM known
    WINDOW in_order AS (PARTITION BY site ORDER BY timestamp)
),
holes AS (SELECT *, unnest(range(1, steps)) AS step FROM pairs WHERE steps BETWEEN 2 AND 4),
fills AS (
    SELECT
        site,
        timestamp + to_minutes(5 * step) AS filled_at,
        (filled_at - INTERVAL 3 HOUR)::DATE AS service_date,
        flow + (next_flow - flow) * step / steps AS total_flow
    FROM holes
),
records AS (
    SELECT service_date, site, timestamp, total_flow, samples FROM usable
    UNION ALL
    SELECT service_date, site, filled_at, total_flow, 0
    FROM fills ANTI JOIN kept_days USING (service_date, site)
),
periods AS (
    SELECT
        service_date,
        site,
        period.name,
        sum(total_flow) AS flow,
        sum(samples) AS weight,
        count(*) FILTER (samples = 0) AS filled,
        count(DISTINCT timestamp) = period.slots AS is_complete
    FROM records
    SEMI JOIN study_dates USING (service_date)
    JOIN (VALUES ('EA', 0, 36), ('AM', 36, 36), ('MD', 72, 78), ('PM', 150, 42), ('EV', 192, 96))
        AS period(name, first_slot, slots)
        ON date_sub('minute', service_date + INTERVAL 3 HOUR, timestamp) // 5 - period.first_slot
            BETWEEN 0 AND period.slots - 1
    GROUP BY service_date, site, period.name, period.slots
),
days AS (
    SELECT
        site,
        sum(flow) AS day_flow,
        sum(weight) AS day_weight,
        map(list(name), list(flow)) AS flows,
        map(list(name), list(weight)) AS weights,
        sum(filled) AS day_filled
    FROM periods
    GROUP BY service_date, site
    HAVING count(*) FILTER (is_complete) = 5
)
SELECT
    unnest(site),
    round(sum(day_flow * day_weight) / sum(day_weight))::BIGINT AS count_day,
    round(sum(flows['EA'] * weights['EA']) / sum(weights['EA']))::BIGINT AS count_ea,
    round(sum(flows['AM'] * weights['AM']) / sum(weights['AM']))::BIGINT AS count_am,
    round(sum(flows['MD'] * weights['MD']) / sum(weights['MD']))::BIGINT AS count_md,
    round(sum(flows['PM'] * weights['PM']) / sum(weights['PM']))::BIGINT AS count_pm,
    round(sum(flows['EV'] * weights['EV']) / sum(weights['EV']))::BIGINT AS count_ev,
    count(*) AS number_of_weekdays,
    count(*) FILTER (day_filled > 0) AS repaired_days,
    sum(day_filled)::BIGINT AS filled_slots
FROM days
GROUP BY site
