SELECT format, date_trunc('month', date)::DATE AS month_start, count(*) AS n_rows, count(DISTINCT tab) AS n_tabs,
       sum(cs_amount_all) AS cs_amount
FROM daily_sales JOIN report_options USING (tab)
WHERE date IS NOT NULL AND format IS NOT NULL
GROUP BY ALL
