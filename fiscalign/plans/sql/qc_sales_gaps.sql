WITH stretches AS (
    SELECT tab, date + 1 AS gap_start,
           lead(date, 1, DATE '2019-03-14') OVER (PARTITION BY tab ORDER BY date) - 1 AS gap_end
    FROM (SELECT DISTINCT tab, date FROM daily_sales WHERE tab IS NOT NULL AND date <= DATE '2019-03-13')
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS n_days, gap_end = DATE '2019-03-13' AS is_open
FROM stretches
WHERE n_days >= 14
