-- Passes and failures of each expectation over all candidate site-days, after each of four updates.
WITH updates(update_number, feed) AS (
    VALUES (1, 'first'), (2, 'with_late'), (3, 'with_both'), (4, 'with_both')
),
candidates AS (
    SELECT
        feed,
        site.station IS NOT NULL AS station_is_present,
        count(DISTINCT timestamp) = 288 AS complete_day,
        count(DISTINCT timestamp) FILTER (time_period = 'EA') = 36 AS complete_ea,
        count(DISTINCT timestamp) FILTER (time_period = 'AM') = 36 AS complete_am,
        count(DISTINCT timestamp) FILTER (time_period = 'MD') = 78 AS complete_md,
        count(DISTINCT timestamp) FILTER (time_period = 'PM') = 42 AS complete_pm,
        count(DISTINCT timestamp) FILTER (time_period = 'EV') = 96 AS complete_ev,
        station_is_present AND complete_day AND complete_ea AND complete_am AND complete_md
            AND complete_pm AND complete_ev AS is_kept
    FROM labelled_deliveries JOIN study_dates USING (service_date)
    WHERE samples > 0 AND total_flow IS NOT NULL
    GROUP BY feed, service_date, site
),
verdicts AS (
    UNPIVOT candidates ON COLUMNS(* EXCLUDE (feed, is_kept)) INTO NAME expectation VALUE is_met
),
expectations AS (
    SELECT *, unnest([
        'station_is_present', 'complete_day',
        'complete_ea', 'complete_am', 'complete_md', 'complete_pm', 'complete_ev'
    ]) AS expectation
    FROM updates
)
SELECT
    update_number,
    expectation,
    count(*) FILTER (is_met) AS passed,
    count(*) FILTER (NOT is_met) AS failed,
    count(*) FILTER (NOT is_kept) AS dropped_rows,
    count(*) FILTER (is_kept) AS stored_rows
FROM expectations LEFT JOIN verdicts USING (feed, expectation)
GROUP BY update_number, expectation
