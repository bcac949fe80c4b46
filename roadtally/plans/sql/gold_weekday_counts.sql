-- Each site's sample-weighted average counts over its kept days.
SELECT 2025 AS year, 'September-October 2025' AS analysis_period, site.*, averages.* EXCLUDE (site)
FROM averages
