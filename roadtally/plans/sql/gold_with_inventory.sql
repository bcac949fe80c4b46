-- Each site's daily average with the register entry in force on its last kept day.
SELECT
    site.*,
    last_service_date,
    count_day,
    entry_id,
    station_name,
    postmile,
    lanes,
    if(lanes > 0, count_day / lanes, NULL) AS count_per_lane
FROM averages
LEFT JOIN station_inventory AS entry
    ON entry.station = site.station AND valid_from <= last_service_date
QUALIFY row_number() OVER (PARTITION BY site ORDER BY valid_from DESC, entry_id DESC) = 1
