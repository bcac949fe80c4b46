-- The five highest daily averages of each district and lane type, ties included.
SELECT
    site.*,
    count_day,
    number_of_weekdays,
    (rank() OVER (PARTITION BY site.district, site.lane_type ORDER BY count_day DESC))::INT
        AS count_rank
FROM averages
QUALIFY count_rank <= 5
