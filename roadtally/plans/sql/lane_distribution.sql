-- Each lane's weekday flow per site and period, and its share of all the site's lanes.
WITH lanes AS (
    SELECT
        site,
        time_period,
        total_flow,
        unnest([1, 2, 3, 4, 5]) AS lane,
        unnest([lane_1_flow, lane_2_flow, lane_3_flow, lane_4_flow, lane_5_flow]) AS lane_flow
    FROM usable JOIN study_dates USING (service_date)
)
SELECT
    unnest(site),
    time_period,
    lane,
    count(*) AS records,
    count(*) FILTER (lane_flow = 0 AND total_flow > 0) AS empty_records,
    sum(lane_flow)::BIGINT AS flow,
    flow / nullif(sum(flow) OVER (PARTITION BY site, time_period), 0) AS share
FROM lanes
WHERE lane_flow IS NOT NULL
GROUP BY site, time_period, lane
