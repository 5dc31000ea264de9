WITH open_periods AS (
    SELECT *, (count(*) OVER (PARTITION BY parent_merchant))::INTEGER AS n_open,
           row_number() OVER (PARTITION BY parent_merchant ORDER BY report_end_date, label) AS place,
           (DATE '2019-03-13' - begin_date)::INTEGER AS elapsed
    FROM schedule_quarters
    WHERE begin_date <= DATE '2019-03-13' AND DATE '2019-03-13' < end_date
)
SELECT o.parent_merchant, CASE o.place WHEN 1 THEN 'earliest' ELSE 'latest' END AS policy, o.n_open,
       'Prelim' || o.label AS label, o.begin_date, o.elapsed + 1 AS days,
       t.begin_date AS twin_begin_date, t.begin_date + o.elapsed AS twin_end_date
FROM open_periods o
LEFT JOIN calendar_roll t ON t.parent_merchant = o.parent_merchant AND t.label = o.prior_label
WHERE o.n_open > 1 AND o.place IN (1, o.n_open)
