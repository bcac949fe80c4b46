-- Every site-day with a usable record.
SELECT service_date, site.*, site_days.* EXCLUDE (service_date, site) FROM site_days
