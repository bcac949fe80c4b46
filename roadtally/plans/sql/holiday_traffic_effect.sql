-- Flow on each listed date against the same sites' mean on study dates.
WITH normal AS (SELECT site, avg(count_day) AS normal_count FROM kept_days GROUP BY site),
listed AS (
    SELECT holiday_date, string_agg(DISTINCT holiday_type, ',' ORDER BY holiday_type) AS types
    FROM holidays
    GROUP BY holiday_date
)
SELECT
    holiday_date,
    site.district,
    types AS holiday_types,
    count(*) AS sites,
    sum(count_day) AS holiday_flow,
    sum(normal_count) AS normal_flow,
    holiday_flow / nullif(normal_flow, 0) AS ratio
FROM site_days
JOIN normal USING (site)
JOIN listed ON service_date = holiday_date
WHERE is_complete
GROUP BY holiday_date, site.district, types
