WITH days AS (
    SELECT parent_merchant, merchant, date, count(*) AS n_rows, sum(cs_amount_all) AS cs_amount,
           sum(index_blended_amount_all) AS index_amount, max(loaded_at) AS last_loaded_at
    FROM series_sales
    GROUP BY ALL
)
SELECT *, date + ((10 - isodow(date)) % 7)::INTEGER AS week_end,
       (SELECT sum(transactions) FROM panel_counts WHERE optimized_date = days.date) AS panel_transactions,
       year(date)::INTEGER AS "year"
FROM days
