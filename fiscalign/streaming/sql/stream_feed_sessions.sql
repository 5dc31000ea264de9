WITH moments AS (
    SELECT tab, loaded_at, count(*) AS n_rows, max(date) AS latest_date,
           loaded_at > lag(loaded_at) OVER (PARTITION BY tab ORDER BY loaded_at) + INTERVAL 168 HOUR AS is_restart
    FROM daily_sales
    WHERE tab IS NOT NULL
    GROUP BY tab, loaded_at
)
SELECT tab, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, sum(n_rows)::BIGINT AS n_rows,
       max(latest_date) AS latest_date
FROM (SELECT *, count(*) FILTER (is_restart) OVER (PARTITION BY tab ORDER BY loaded_at) AS restarts FROM moments)
GROUP BY tab, restarts
