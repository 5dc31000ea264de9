WITH compared AS (
    SELECT c.parent_merchant, c.label, c.prior_label AS previous_label, c.report_days - p.report_days AS extra_days,
           (c.report_start_date - p.report_start_date - 364)::INTEGER AS start_shift_days, c.report_start_date
    FROM linked_periods c
    LEFT JOIN calendar_periods p ON p.parent_merchant = c.parent_merchant AND p.label = c.prior_label
)
SELECT * EXCLUDE (report_start_date),
       CASE WHEN extra_days IS NULL THEN 'unpaired' WHEN extra_days = 7 THEN 'extra_week'
            WHEN extra_days = -7 THEN 'lapping' WHEN start_shift_days = 7 THEN 'shifted' ELSE 'regular' END AS kind,
       (isodow(report_start_date) - 1)::INTEGER AS start_weekday
FROM compared
