WITH long_quarters AS (
    SELECT * FROM calendar_periods SEMI JOIN extra_week_detect USING (parent_merchant, label)
)
SELECT DISTINCT s.parent_merchant, unnest([s.label, s.prior_label]) AS label
FROM linked_periods s
JOIN calendar_periods p ON p.parent_merchant = s.parent_merchant AND p.label = s.prior_label
JOIN long_quarters q ON q.parent_merchant = s.parent_merchant
WHERE s.days >= 14 AND s.report_start_date > q.report_end_date AND s.report_start_date < q.report_end_date + 360
