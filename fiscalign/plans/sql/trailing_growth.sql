WITH days AS (
    SELECT tab, date, sum(cs_amount_all) AS amount
    FROM daily_sales WHERE tab IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT tab, date,
           coalesce(sum(amount) OVER (timeline RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW), 0) AS cs_28d,
           coalesce(sum(amount) OVER (timeline
               RANGE BETWEEN INTERVAL 391 DAY PRECEDING AND INTERVAL 364 DAY PRECEDING), 0)
               AS previous_cs_28d
    FROM days
    WINDOW timeline AS (PARTITION BY tab ORDER BY date)
)
SELECT *, CASE WHEN previous_cs_28d > 0 THEN cs_28d::DOUBLE / previous_cs_28d - 1 END AS growth FROM sums
