-- Reporting and complete sites for every study date and every district that ever reports.
WITH grid AS (
    SELECT unnest((SELECT list(service_date) FROM study_dates)) AS service_date, district
    FROM (SELECT DISTINCT district FROM usable)
)
SELECT
    grid.service_date,
    district,
    count(is_complete) AS sites_reporting,
    count(*) FILTER (is_complete) AS sites_complete,
    sites_complete / nullif(sites_reporting, 0) AS complete_share
FROM grid
LEFT JOIN site_days
    ON site_days.service_date = grid.service_date AND site.district IS NOT DISTINCT FROM district
GROUP BY grid.service_date, district
