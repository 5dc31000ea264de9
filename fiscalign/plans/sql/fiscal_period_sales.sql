SELECT parent_merchant, merchant, label, days, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       sum(cs_amount_all) AS cs_amount, sum(index_blended_amount_all) AS index_amount
FROM period_sales_rows
GROUP BY ALL
