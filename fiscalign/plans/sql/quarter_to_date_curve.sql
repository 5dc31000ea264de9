WITH sold AS (
    SELECT parent_merchant, merchant, label, date, sum(cs_amount_all) AS amount
    FROM period_sales_rows
    WHERE is_prelim
    GROUP BY ALL
), dates AS (
    SELECT parent_merchant, merchant, label, prior_label,
           unnest(generate_series(period_begin_date, period_end_date, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT parent_merchant, merchant, label FROM sold)
    JOIN linked_periods USING (parent_merchant, label)
), curve AS (
    SELECT parent_merchant, merchant, label, prior_label, (row_number() OVER so_far)::INTEGER AS day_no, date,
           coalesce(amount, 0) AS cs_amount, sum(coalesce(amount, 0)) OVER so_far AS cs_to_date
    FROM dates
    LEFT JOIN sold USING (parent_merchant, merchant, label, date)
    WINDOW so_far AS (PARTITION BY parent_merchant, merchant, label ORDER BY date)
)
SELECT c.* EXCLUDE (prior_label), p.cs_to_date AS previous_cs_to_date
FROM curve c
LEFT JOIN curve p
    ON p.parent_merchant = c.parent_merchant AND p.merchant = c.merchant
   AND p.label = c.prior_label AND p.day_no = c.day_no
