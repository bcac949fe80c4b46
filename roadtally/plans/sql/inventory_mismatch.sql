-- Attributes in which a station's rows differ from its register entry of that day.
WITH appearances AS (
    SELECT service_date, site, count(*) AS records
    FROM labelled
    WHERE timestamp IS NOT NULL AND station IS NOT NULL
    GROUP BY service_date, site
),
compared AS (
    SELECT
        site.station,
        service_date,
        records,
        if(entry_id IS NULL, ['unlisted'], [
            if(site.district IS DISTINCT FROM entry.district, 'district', NULL),
            if(site.freeway IS DISTINCT FROM entry.freeway, 'freeway', NULL),
            if(
                site.direction_of_travel IS DISTINCT FROM entry.direction_of_travel,
                'direction_of_travel',
                NULL
            ),
            if(site.lane_type IS DISTINCT FROM entry.lane_type, 'lane_type', NULL),
            if(site.station_length IS DISTINCT FROM entry.station_length, 'station_length', NULL)
        ]) AS findings
    FROM appearances
    LEFT JOIN station_inventory AS entry
        ON entry.station = site.station AND valid_from <= service_date
    QUALIFY row_number() OVER (
        PARTITION BY service_date, site ORDER BY valid_from DESC, entry_id DESC
    ) = 1
)
SELECT
    station,
    finding,
    sum(records)::BIGINT AS records,
    count(DISTINCT service_date) AS days,
    min(service_date) AS first_service_date,
    max(service_date) AS last_service_date
FROM (SELECT *, unnest(findings) AS finding FROM compared)
WHERE finding IS NOT NULL
GROUP BY station, finding
