WITH denominators AS (
    SELECT parent_merchant, label, sum(transactions) AS denominator
    FROM calendar_periods JOIN panel_counts ON optimized_date BETWEEN period_begin_date AND period_end_date
    GROUP BY ALL
), valued AS (
    SELECT s.*, p.prior_label,
           CASE WHEN denominator > 0 THEN index_amount::DOUBLE * s.days / denominator END AS index_value
    FROM fiscal_period_sales s
    JOIN linked_periods p USING (parent_merchant, label)
    LEFT JOIN denominators USING (parent_merchant, label)
)
SELECT parent_merchant, merchant, c.label, p.label AS previous_label,
       CASE WHEN p.cs_amount > 0 THEN c.cs_amount::DOUBLE / p.cs_amount - 1 END AS cs_growth,
       CASE WHEN p.index_value > 0 THEN c.index_value / p.index_value - 1 END AS index_growth
FROM valued c
JOIN valued p USING (parent_merchant, merchant)
WHERE p.label = c.prior_label
