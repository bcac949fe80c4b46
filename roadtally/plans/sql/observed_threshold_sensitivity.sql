-- Each site's daily average over the kept days observed to at least each threshold.
WITH judged AS (
    SELECT *, average_percent_observed >= threshold AS qualifies
    FROM (SELECT *, unnest([50, 75, 90, 100]) AS threshold FROM kept_days)
)
SELECT
    unnest(site),
    threshold,
    count(*) AS days_total,
    count(*) FILTER (qualifies) AS days_qualified,
    round(
        sum(count_day * samples_day) FILTER (qualifies) / sum(samples_day) FILTER (qualifies)
    )::BIGINT AS count_day,
    round(sum(count_day * samples_day) / sum(samples_day))::BIGINT AS count_all_days
FROM judged
GROUP BY site, threshold
