WITH weeks AS (
    SELECT parent_merchant, merchant, label, prior_label, ((date - period_begin_date) // 7 + 1)::INTEGER AS week_no,
           sum(cs_amount_all) AS cs_amount
    FROM period_sales_rows
    WHERE NOT is_prelim AND cs_amount_all IS NOT NULL
    GROUP BY ALL
)
SELECT c.* EXCLUDE (prior_label), p.cs_amount AS previous_cs_amount,
       CASE WHEN p.cs_amount > 0 THEN c.cs_amount::DOUBLE / p.cs_amount - 1 END AS growth
FROM weeks c
LEFT JOIN weeks p
    ON p.parent_merchant = c.parent_merchant AND p.merchant = c.merchant
   AND p.label = c.prior_label AND p.week_no = c.week_no
