-- The twelve successive slots with the greatest flow on each kept day.
WITH slots AS (
    SELECT service_date, site, count_day, timestamp, sum(total_flow) AS flow
    FROM usable JOIN kept_days USING (service_date, site)
    GROUP BY ALL
),
hours AS (
    SELECT
        *,
        count(*) OVER ahead AS length,
        sum(flow) OVER ahead AS peak_flow,
        max(flow) OVER ahead AS top_flow
    FROM slots
    WINDOW ahead AS (
        PARTITION BY service_date, site ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING
    )
)
SELECT
    service_date,
    site.*,
    timestamp AS peak_start,
    peak_flow,
    count_day,
    peak_flow / nullif(count_day, 0) AS k_factor,
    peak_flow / 12 / nullif(top_flow, 0) AS peak_hour_factor
FROM hours
WHERE length = 12
QUALIFY row_number() OVER (PARTITION BY service_date, site ORDER BY peak_flow DESC, timestamp) = 1
