-- What each of three runs adds to bronze, and what bronze holds afterwards.
WITH runs AS (
    SELECT run_number, unnest(['2025/09', '2025/10']) AS source_folder
    FROM (VALUES (1), (2), (3)) AS numbers(run_number)
),
arrivals AS (
    SELECT source_folder, total_flow, if(delivered_at < TIMESTAMP '2025-10-03', 1, 2) AS found_by
    FROM station_readings
)
SELECT
    run_number,
    source_folder,
    count(*) FILTER (found_by = run_number) AS rows_added,
    count(*) FILTER (found_by <= run_number) AS rows_stored,
    coalesce(sum(total_flow) FILTER (found_by <= run_number), 0) AS flow_stored
FROM runs LEFT JOIN arrivals USING (source_folder)
GROUP BY run_number, source_folder
