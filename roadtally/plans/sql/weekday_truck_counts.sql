-- Each site's average count times the truck share of the closest records that classify vehicles:
-- those of non-holiday weekdays, and only where the district has none, those of other days.
WITH classified AS (
    SELECT
        site AS other,
        isodow(service_date) > 5 OR service_date IN (SELECT holiday_date FROM holidays)
            AS is_other_day,
        sum(truck_flow) AS trucks,
        sum(total_flow) AS vehicles
    FROM labelled_deliveries
    WHERE feed = 'with_november' AND reject_reason IS NULL AND truck_flow IS NOT NULL
    GROUP BY ALL
),
sources AS (
    SELECT site, unnest(['site', 'road', 'district']) AS source, unnest([1, 2, 3]) AS distance
    FROM averages
),
mixes AS (
    SELECT
        site,
        source || if(is_other_day, '_other_days', '') AS share_source,
        sum(trucks) AS all_trucks,
        sum(vehicles) AS all_vehicles
    FROM sources JOIN classified ON other.district IS NOT DISTINCT FROM site.district
    WHERE CASE source
        WHEN 'site' THEN other IS NOT DISTINCT FROM site
        WHEN 'road' THEN (other.freeway, other.direction_of_travel)
            IS NOT DISTINCT FROM (site.freeway, site.direction_of_travel)
        ELSE true
    END
    GROUP BY site, source, distance, is_other_day
    HAVING all_vehicles > 0
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY is_other_day, distance) = 1
)
SELECT
    unnest(site),
    count_day,
    share_source,
    all_trucks / all_vehicles AS truck_share,
    round(count_day * all_trucks / all_vehicles)::BIGINT AS truck_count
FROM averages LEFT JOIN mixes USING (site)
