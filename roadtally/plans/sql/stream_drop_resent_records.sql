-- Each distinct reading once.
SELECT DISTINCT timestamp, site.*, samples, percent_observed, total_flow
FROM labelled
WHERE timestamp IS NOT NULL AND station IS NOT NULL
