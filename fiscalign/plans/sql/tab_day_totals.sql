SELECT tab, date, sum(cs_amount_all) AS cs_amount
FROM daily_sales
WHERE tab IS NOT NULL AND date IS NOT NULL AND cs_amount_all IS NOT NULL
GROUP BY ALL
