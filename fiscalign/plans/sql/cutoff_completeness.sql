WITH runs AS (
    SELECT DISTINCT loaded_at::DATE AS run_date, run_date - [5, 6, 7, 8, 2, 3, 4][isodow(run_date)] AS cutoff
    FROM daily_sales
)
SELECT run_date, cutoff, count(date) AS n_rows, count(date) FILTER (loaded_at::DATE <= run_date) AS n_loaded,
       n_loaded / nullif(n_rows, 0) AS loaded_share
FROM runs
LEFT JOIN daily_sales ON date BETWEEN cutoff - 6 AND cutoff
GROUP BY run_date, cutoff
