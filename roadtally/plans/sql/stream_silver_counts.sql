-- However the records are batched, the stream ends with the kept site-days.
SELECT
    service_date,
    site.*,
    count_day, count_ea, count_am, count_md, count_pm, count_ev,
    samples_day
FROM kept_days
