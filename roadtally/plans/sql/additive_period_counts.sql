-- The daily average shared out over the periods by largest remainder.
WITH periods AS (
    SELECT
        site,
        count_day,
        nullif(greatest(count_ea + count_am + count_md + count_pm + count_ev, 0), 0) AS total,
        unnest([1, 2, 3, 4, 5]) AS position,
        unnest(['EA', 'AM', 'MD', 'PM', 'EV']) AS time_period,
        unnest([count_ea, count_am, count_md, count_pm, count_ev]) AS period_count
    FROM averages
),
quotas AS (
    SELECT
        *,
        (count_day::HUGEINT * period_count % total + total) % total AS remainder,
        (count_day::HUGEINT * period_count - remainder) // total AS whole
    FROM periods
)
SELECT
    site.*,
    time_period,
    count_day,
    period_count,
    whole::BIGINT + if(
        row_number() OVER (PARTITION BY site ORDER BY remainder DESC, position)
            <= count_day - sum(whole) OVER (PARTITION BY site),
        1,
        0
    ) AS adjusted_count
FROM quotas
