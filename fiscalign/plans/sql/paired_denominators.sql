SELECT c.scenario, c.parent_merchant, c.label, p.label AS previous_label,
       p.denom_unadjusted AS previous_denom_unadjusted, p.denom_adjusted AS previous_denom_adjusted,
       c.denom_unadjusted AS current_denom_unadjusted, c.denom_adjusted AS current_denom_adjusted,
       p.days AS previous_days, c.days AS current_days
FROM window_denominators c
JOIN linked_periods l USING (parent_merchant, label)
JOIN window_denominators p USING (scenario, parent_merchant)
WHERE p.label = l.prior_label
