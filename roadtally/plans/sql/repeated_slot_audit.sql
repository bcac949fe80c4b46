-- Site-days with more than one usable record at some timestamp.
WITH slots AS (
    SELECT
        service_date,
        site,
        count(*) AS records,
        count(DISTINCT total_flow) AS flows,
        sum(total_flow) AS flow,
        max(total_flow) AS greatest_flow
    FROM usable
    GROUP BY service_date, site, timestamp
)
SELECT
    service_date,
    unnest(site),
    count(*) FILTER (records > 1) AS repeated_slots,
    count(*) FILTER (flows > 1) AS conflicting_slots,
    (sum(records) - count(*))::BIGINT AS extra_records,
    sum(flow) AS count_day,
    sum(flow) - sum(greatest_flow) AS excess_flow
FROM slots
GROUP BY service_date, site
HAVING max(records) > 1
