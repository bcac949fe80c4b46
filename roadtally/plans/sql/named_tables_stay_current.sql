-- The rows and flow of the four datasets after each of four updates; the last frees residual days.
WITH updates(update_number, feed, freed) AS (
    VALUES (1, 'first', NULL), (2, 'with_late', NULL), (3, 'with_both', NULL),
        (4, 'with_both', 'Residual')
),
listed AS (SELECT * FROM updates JOIN holidays ON holiday_type IS DISTINCT FROM freed),
silver AS (
    SELECT * FROM updates JOIN feed_days USING (feed) JOIN weekdays USING (service_date)
    WHERE is_complete AND NOT EXISTS (
        FROM listed
        WHERE listed.update_number = updates.update_number AND holiday_date = service_date
    )
),
shown(update_number, dataset, row_count, flow) AS (
    SELECT update_number, unnest(['holidays', 'bronze', 'silver', 'gold']), 0, NULL FROM updates
    UNION ALL
    SELECT update_number, 'holidays', 1, NULL FROM listed
    UNION ALL
    SELECT update_number, 'bronze', 1, total_flow FROM updates JOIN deliveries USING (feed)
    UNION ALL
    SELECT update_number, 'silver', 1, count_day FROM silver
    UNION ALL
    SELECT update_number, 'gold', 1, round(sum(count_day * samples_day) / sum(samples_day))
    FROM silver GROUP BY update_number, site
)
SELECT update_number, dataset, sum(row_count)::BIGINT AS row_count, sum(flow) AS flow
FROM shown
GROUP BY update_number, dataset
