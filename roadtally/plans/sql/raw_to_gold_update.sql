-- A full update ends in the same gold table as a batch build.
SELECT 2025 AS year, 'September-October 2025' AS analysis_period, site.*, averages.* EXCLUDE (site)
FROM averages
