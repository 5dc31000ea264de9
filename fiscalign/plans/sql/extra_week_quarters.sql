SELECT DISTINCT parent_merchant, unnest([label, prior_label]) AS label
FROM linked_periods
SEMI JOIN extra_week_detect USING (parent_merchant, label)
