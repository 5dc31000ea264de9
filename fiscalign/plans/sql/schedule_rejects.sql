SELECT parent_merchant, label, begin_date, end_date, series, days, report_start_date, report_end_date, report_days,
       coalesce(reason, 'conflict') AS reason
FROM checked_schedule c
WHERE c.reason IS NOT NULL
   OR NOT EXISTS (SELECT 1 FROM schedule_load s WHERE s.parent_merchant = c.parent_merchant AND s.label = c.label)
