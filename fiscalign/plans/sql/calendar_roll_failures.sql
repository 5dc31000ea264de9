SELECT p.parent_merchant, CASE WHEN c.label IS NULL THEN 'no_next_period' ELSE 'no_prior_year' END AS reason,
       c.label, c.prior_label AS missing_label
FROM (SELECT DISTINCT parent_merchant FROM schedule_load) p
LEFT JOIN current_quarters c ON c.parent_merchant = p.parent_merchant AND c.run_date = DATE '2019-03-15'
WHERE (SELECT count(*) FROM calendar_roll r WHERE r.parent_merchant = p.parent_merchant AND r.label LIKE 'Prelim%') < 2
