-- Usable records on study dates.
SELECT service_date, timestamp, site.*, samples, percent_observed, total_flow
FROM usable JOIN study_dates USING (service_date)
