-- Site-days on study dates that are not complete, and by how much.
SELECT
    service_date,
    site.*,
    periods_day, periods_ea, periods_am, periods_md, periods_pm, periods_ev,
    count_day,
    greatest(36 - periods_ea, 0) + greatest(36 - periods_am, 0) + greatest(78 - periods_md, 0)
        + greatest(42 - periods_pm, 0) + greatest(96 - periods_ev, 0) AS missing_slots,
    missing_slots + periods_day - 288 AS extra_slots,
    concat_ws(
        ',',
        if(periods_day <> 288, 'complete_day', NULL),
        if(periods_ea <> 36, 'complete_ea', NULL),
        if(periods_am <> 36, 'complete_am', NULL),
        if(periods_md <> 78, 'complete_md', NULL),
        if(periods_pm <> 42, 'complete_pm', NULL),
        if(periods_ev <> 96, 'complete_ev', NULL)
    ) AS failed_rules
FROM site_days JOIN study_dates USING (service_date)
WHERE NOT is_complete
