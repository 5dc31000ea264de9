WITH dates AS (
    SELECT parent_merchant, label, reported_revenue,
           unnest(generate_series(report_start_date, report_end_date, INTERVAL 1 DAY))::DATE AS date
    FROM calendar_periods JOIN reported_quarters USING (parent_merchant, label)
    WHERE reported_revenue IS NOT NULL
), parts AS (
    SELECT parent_merchant, label, reported_revenue, date_trunc('quarter', date)::DATE AS quarter_start,
           count(DISTINCT date) AS n_days, coalesce(sum(cs_amount_all), 0)::DOUBLE AS weight
    FROM dates LEFT JOIN (SELECT * FROM series_sales WHERE merchant = 'all') USING (parent_merchant, date)
    GROUP BY ALL
), shares AS (
    SELECT *, min(weight) OVER whole <= 0 AS by_days,
           if(by_days, n_days / sum(n_days) OVER whole, weight / sum(weight) OVER whole) AS share
    FROM parts WINDOW whole AS (PARTITION BY parent_merchant, label)
)
SELECT parent_merchant, quarter_start, sum(reported_revenue * share) AS revenue, count(*) AS n_parts,
       count(*) FILTER (by_days) AS n_by_days, sum(n_days)::BIGINT AS n_days
FROM shares GROUP BY ALL
