SELECT c.parent_merchant, c.label,
       CASE WHEN c.report_days - p.report_days = 7 THEN 'extra_week'
            WHEN c.report_days - p.report_days = -7 THEN 'lapping'
            WHEN c.report_start_date - p.report_start_date = 371 THEN 'shifted' END AS kind,
       c.report_start_date, c.report_end_date, c.report_days
FROM schedule_quarters c
JOIN schedule_load p ON p.parent_merchant = c.parent_merchant AND p.label = c.prior_label
WHERE kind IS NOT NULL AND c.report_end_date > DATE '2019-03-13'
  AND c.parent_merchant IN (SELECT parent_merchant FROM coverage)
