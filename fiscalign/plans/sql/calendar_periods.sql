SELECT *, label LIKE 'Prelim%' AS is_prelim, left(right(label, 6), 1)::INTEGER AS fiscal_quarter,
       right(label, 4)::INTEGER AS fiscal_year
FROM (
    SELECT DISTINCT parent_merchant, label, period_begin_date, period_end_date, series, days,
           report_start_date, report_end_date, report_days
    FROM fiscal_calendar
    WHERE regexp_full_match(label, '(Prelim)?[1-4]Q[0-9]{4}')
      AND series IS NOT NULL AND report_start_date IS NOT NULL AND report_end_date IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY parent_merchant, label) = 1
