WITH dates AS (
    SELECT unnest(generate_series(min(optimized_date), max(optimized_date), INTERVAL 1 DAY))::DATE AS optimized_date
    FROM panel_counts
), days AS (
    SELECT cobrand_id, optimized_date, count(c.cobrand_id) AS n_rows, sum(transactions) AS transactions
    FROM (SELECT unnest([4101, 4102])::BIGINT AS cobrand_id, optimized_date FROM dates)
    LEFT JOIN panel_counts c USING (cobrand_id, optimized_date)
    GROUP BY ALL
)
SELECT d.*,
       CASE WHEN d.n_rows = 0 THEN 'missing' WHEN d.n_rows > 1 THEN 'repeated'
            WHEN coalesce(d.transactions, 0) <= 0 THEN 'empty'
            WHEN p.transactions > 0 AND abs(d.transactions - p.transactions) * 100 > p.transactions * 15 THEN 'jump'
       END AS finding
FROM days d
LEFT JOIN days p ON p.cobrand_id = d.cobrand_id AND p.optimized_date = d.optimized_date - 7
WHERE finding IS NOT NULL
