WITH totals AS (
    SELECT s.channel, w.scenario, o.parent_merchant, o.merchant, w.label, p.prior_label, w.days,
           sum(cs_amount_all) FILTER (date BETWEEN w.period_begin_date AND w.period_end_date) AS raw,
           sum(cs_amount_all) FILTER (date BETWEEN begin_date_adjusted AND end_date_final) AS adjusted
    FROM channel_sales s
    JOIN canonical_options o USING (tab)
    JOIN adjusted_windows w USING (parent_merchant)
    JOIN linked_periods p USING (parent_merchant, label)
    GROUP BY ALL
    HAVING count(*) FILTER (date BETWEEN w.period_begin_date AND w.period_end_date) > 0
       AND count(*) FILTER (date BETWEEN begin_date_adjusted AND end_date_final) > 0
), pairs AS (
    SELECT channel, scenario, parent_merchant, o.order_id, o.format_name, p.days, p.label AS previous_label,
           c.label AS current_label, p.raw AS last_year, p.adjusted AS last_year_adjusted, c.raw AS this_year
    FROM totals c
    JOIN totals p USING (channel, scenario, parent_merchant, merchant)
    JOIN canonical_options o USING (parent_merchant, merchant)
    WHERE p.label = c.prior_label
), lapping AS (
    SELECT * FROM pairs WHERE scenario = 'lapping' AND days = 98
), merged AS (
    SELECT * FROM pairs WHERE scenario = 'calendar_shift' AND days <> 98
    UNION ALL
    SELECT l.* FROM lapping l
    SEMI JOIN extra_week_detect d ON d.parent_merchant = l.parent_merchant AND d.label = l.previous_label
), shift AS (
    SELECT * FROM merged m
    WHERE current_label <> 'Prelim1Q2019' OR NOT (
        parent_merchant = 'quillobar_grill'
        OR EXISTS (SELECT 1 FROM lapping l WHERE l.parent_merchant = m.parent_merchant AND l.channel = m.channel)
    )
)
SELECT p.order_id, format_name, current_label,
       p.last_year_adjusted AS pv_previous_adjusted, p.this_year AS pv_current_adjusted,
       s.last_year AS store_sales_previous_unadjusted, s.this_year AS store_sales_current_unadjusted,
       p.last_year_adjusted + s.last_year AS panel_sales_prior_blended,
       p.this_year + s.this_year AS panel_sales_current_blended,
       p.last_year + s.last_year AS panel_sales_prior, p.this_year + s.this_year AS panel_sales_current
FROM shift p
JOIN shift s USING (format_name, current_label)
WHERE p.channel = 'payment' AND s.channel = 'store'
  AND EXISTS (SELECT 1 FROM report_options o WHERE o.format_name = p.format_name AND o.format = 'captive')
