SELECT tab, date + ((10 - isodow(date)) % 7)::INTEGER AS week_end, count(*) AS n_rows,
       sum(cs_amount_all) AS cs_amount, sum(index_blended_amount_all) AS index_amount
FROM daily_sales
WHERE tab IS NOT NULL AND loaded_at::DATE - date <= 28
GROUP BY ALL
