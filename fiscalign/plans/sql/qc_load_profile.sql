SELECT loaded_at::DATE AS load_date, count(*) AS n_rows,
       count(*) FILTER (tab IS NULL OR date IS NULL) AS n_null_key,
       count(*) FILTER (cs_amount_all IS NULL OR index_blended_amount_all IS NULL) AS n_null_amount,
       count(*) FILTER (cs_amount_all < 0) AS n_negative,
       count(*) FILTER (loaded_at::DATE - date > 8) AS n_late,
       count(*) FILTER (tab IS NOT NULL AND date IS NOT NULL AND first_loaded_at < loaded_at) AS n_resent,
       count(*) - count(DISTINCT (tab, date, cs_amount_all, index_blended_amount_all, market_id, loaded_at))
           AS n_copies,
       max(loaded_at::DATE - date)::INTEGER AS max_delay_days
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY tab, date, market_id) AS first_loaded_at FROM daily_sales)
GROUP BY ALL
