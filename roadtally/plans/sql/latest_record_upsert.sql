-- The winning version of each site's reading at each timestamp.
SELECT timestamp, site.*, samples, percent_observed, total_flow, delivered_at
FROM labelled_deliveries
WHERE feed = 'with_late' AND timestamp IS NOT NULL AND station IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, timestamp
    ORDER BY
        delivered_at DESC,
        samples DESC NULLS LAST,
        total_flow DESC NULLS LAST,
        percent_observed DESC NULLS LAST
) = 1
