-- Every raw row under the first rule that removes it, or as kept.
WITH judged AS (
    SELECT
        district,
        total_flow,
        CASE
            WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN service_date NOT BETWEEN '2025-09-01' AND '2025-10-31' THEN 'outside_window'
            WHEN isodow(service_date) > 5 THEN 'weekend'
            WHEN service_date IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN NOT is_complete THEN 'incomplete_day'
            ELSE 'kept'
        END AS outcome
    FROM labelled LEFT JOIN site_days USING (service_date, site)
)
SELECT
    district,
    outcome,
    count(*) AS records,
    coalesce(sum(total_flow), 0) AS flow,
    count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM judged
GROUP BY district, outcome
