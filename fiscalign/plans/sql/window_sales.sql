WITH raw AS (
    SELECT scenario, parent_merchant, merchant, label,
           sum(cs_amount_all) AS cs_amount, sum(index_blended_amount_all) AS index_amount
    FROM adjusted_windows JOIN staged_daily_sales USING (parent_merchant)
    WHERE date BETWEEN period_begin_date AND period_end_date
    GROUP BY ALL
), adjusted AS (
    SELECT scenario, parent_merchant, merchant, label,
           sum(cs_amount_all) AS cs_amount_adjusted, sum(index_blended_amount_all) AS index_amount_adjusted
    FROM adjusted_windows JOIN staged_daily_sales USING (parent_merchant)
    WHERE date BETWEEN begin_date_adjusted AND end_date_final
    GROUP BY ALL
)
SELECT scenario, parent_merchant, merchant, label, cs_amount, cs_amount_adjusted, index_amount, index_amount_adjusted,
       (row_number() OVER (PARTITION BY scenario, parent_merchant, merchant ORDER BY label))::INTEGER AS label_rank
FROM raw JOIN adjusted USING (scenario, parent_merchant, merchant, label)
