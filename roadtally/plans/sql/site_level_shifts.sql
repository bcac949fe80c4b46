-- The split of each site's kept days, with three or more on either side, that two medians fit best,
-- after taking out what each date does to the district. Levels are thousandths of a logarithm.
WITH levels AS (
    SELECT
        site,
        service_date,
        round(1000 * ln(1 + greatest(count_day, 0))) AS level,
        level - median(level) OVER (PARTITION BY site) AS deviation
    FROM kept_days
),
adjusted AS (
    SELECT
        site,
        service_date,
        level - if(count(*) OVER peers >= 3, median(deviation) OVER peers, 0) AS level
    FROM levels
    WINDOW peers AS (PARTITION BY site.district, service_date)
),
sides AS (
    SELECT
        site,
        cut.service_date AS shift_date,
        day.service_date < cut.service_date AS is_before,
        day.level,
        median(day.level) OVER (PARTITION BY site, shift_date, is_before) AS centre
    FROM adjusted AS cut JOIN adjusted AS day USING (site)
),
splits AS (
    SELECT
        site,
        shift_date,
        count(*) FILTER (is_before) AS days_before,
        count(*) FILTER (NOT is_before) AS days_after,
        max(centre) FILTER (is_before) AS earlier,
        max(centre) FILTER (NOT is_before) AS later,
        sum(abs(level - centre)) AS misfit,
        median(abs(level - centre)) AS noise
    FROM sides
    GROUP BY site, shift_date
    HAVING days_before >= 3 AND days_after >= 3
)
SELECT
    site.*,
    shift_date,
    days_before,
    days_after,
    exp(earlier / 1000) - 1 AS level_before,
    exp(later / 1000) - 1 AS level_after,
    abs(later - earlier) >= greatest(100, 8 * noise * sqrt(1 / days_before + 1 / days_after))
        AS is_real
FROM splits
QUALIFY row_number() OVER (PARTITION BY site ORDER BY misfit, shift_date) = 1
