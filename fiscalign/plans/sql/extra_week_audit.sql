WITH recent AS (
    SELECT * FROM linked_periods
    WHERE NOT is_prelim AND parent_merchant IN (SELECT parent_merchant FROM coverage)
    QUALIFY row_number() OVER (PARTITION BY parent_merchant ORDER BY period_end_date DESC, label DESC) <= 5
)
SELECT r.parent_merchant, r.label, r.report_days, r.report_days - p.report_days AS extra_days,
       CASE WHEN d.label IS NULL THEN CASE extra_days WHEN 7 THEN 'missed' END
            WHEN extra_days IS DISTINCT FROM 7 THEN 'unconfirmed'
            WHEN r.days <> 98 THEN 'never_laps' END AS finding
FROM recent r
LEFT JOIN calendar_periods p ON p.parent_merchant = r.parent_merchant AND p.label = r.prior_label
LEFT JOIN extra_week_detect d ON d.parent_merchant = r.parent_merchant AND d.label = r.label
WHERE finding IS NOT NULL
