SELECT c.run_date, s.parent_merchant, 'Prelim' || s.label AS label, s.begin_date,
       s.begin_date + CASE WHEN c.is_open THEN c.cutoff - c.begin_date ELSE 1 END::INTEGER AS end_date,
       'Prelim' || s.series AS series,
       CASE WHEN c.is_open THEN c.cutoff - c.begin_date + 1 ELSE 1 END::INTEGER AS days,
       s.report_start_date, s.report_end_date, s.report_days
FROM current_quarters c
JOIN schedule_load s USING (parent_merchant)
WHERE s.label = c.label OR (s.label = c.prior_label AND s.begin_date < c.cutoff AND s.end_date <= c.cutoff)
