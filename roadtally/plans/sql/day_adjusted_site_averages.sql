-- Site levels and district date factors, fitted in turn twenty times.
WITH RECURSIVE fits AS (
    SELECT site, service_date, count_day, 0::DOUBLE AS level, 1::DOUBLE AS factor, 0 AS pass
    FROM kept_days
    UNION ALL
    SELECT
        site,
        service_date,
        count_day,
        new_level,
        coalesce(sum(count_day) OVER same_date / nullif(sum(new_level) OVER same_date, 0), 0),
        pass + 1
    FROM (
        SELECT
            *,
            coalesce(sum(count_day) OVER same_site / nullif(sum(factor) OVER same_site, 0), 0)
                AS new_level
        FROM fits
        WHERE pass < 20
        WINDOW same_site AS (PARTITION BY site)
    )
    WINDOW same_date AS (PARTITION BY site.district, service_date)
),
fitted AS (SELECT * FROM fits WHERE pass = 20),
districts AS (
    SELECT district, avg(factor) AS mean_factor
    FROM (SELECT site.district, service_date, max(factor) AS factor FROM fitted GROUP BY ALL)
    GROUP BY district
)
SELECT unnest(site), count(*) AS days, max(level * mean_factor) AS adjusted_count
FROM fitted JOIN districts ON site.district IS NOT DISTINCT FROM districts.district
GROUP BY site
