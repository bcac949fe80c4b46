-- Nulls per folder and column once November has brought truck_flow.
WITH bronze AS (
    SELECT false AS has_trucks, * FROM station_readings
    UNION ALL BY NAME
    SELECT true AS has_trucks, * FROM november_readings
),
flags AS (
    SELECT source_folder AS folder, has_trucks, COLUMNS(* EXCLUDE (has_trucks)) IS NULL FROM bronze
),
cells AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (folder, has_trucks)) INTO NAME column_name VALUE is_null
)
SELECT
    folder AS source_folder,
    column_name,
    bool_or(has_trucks OR column_name <> 'truck_flow') AS in_source,
    count(*) AS row_count,
    count(*) FILTER (is_null) AS null_count
FROM cells
GROUP BY folder, column_name
