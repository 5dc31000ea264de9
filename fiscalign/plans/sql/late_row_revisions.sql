WITH dated AS (
    SELECT *, period_end_date + ((10 - isodow(period_end_date)) % 7 + 2)::INTEGER AS first_run_date
    FROM period_sales_rows
    WHERE NOT is_prelim
)
SELECT parent_merchant, merchant, label, first_run_date,
       coalesce(sum(cs_amount_all) FILTER (loaded_at::DATE <= first_run_date), 0) AS first_amount,
       coalesce(sum(cs_amount_all), 0) AS final_amount,
       count(*) FILTER (loaded_at::DATE > first_run_date) AS n_late,
       CASE WHEN first_amount > 0 THEN final_amount::DOUBLE / first_amount - 1 END AS revision
FROM dated
GROUP BY parent_merchant, merchant, label, first_run_date
