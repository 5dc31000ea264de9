-- Every Friday on its own: its prelim pairs, and the sales in them that had been loaded by that day.
WITH fridays AS (
    SELECT DATE '2016-01-01' + 7 * week::INTEGER AS run_date, run_date - 2 AS cutoff FROM range(168) weeks(week)
), open_quarters AS (
    SELECT run_date, cutoff, s.parent_merchant, s.label, s.prior_label, s.begin_date,
           (cutoff - s.begin_date + 1)::INTEGER AS days
    FROM fridays JOIN schedule_quarters s ON s.begin_date <= cutoff AND cutoff < s.end_date
    QUALIFY row_number() OVER (PARTITION BY run_date, parent_merchant ORDER BY report_end_date, label) = 1
), periods AS (
    SELECT run_date, q.parent_merchant, 'Prelim' || q.label AS label, q.days,
           unnest([false, true]) AS is_twin, unnest([q.begin_date, t.begin_date]) AS first_day
    FROM open_quarters q JOIN schedule_load t ON t.parent_merchant = q.parent_merchant AND t.label = q.prior_label
    WHERE t.begin_date < cutoff AND t.end_date <= cutoff AND q.days >= 14
), seen AS (
    SELECT run_date, parent_merchant, merchant, label, days, is_twin, first_day,
           sum(cs_amount_all) AS cs_amount, sum(index_blended_amount_all) AS index_amount
    FROM periods JOIN series_sales USING (parent_merchant)
    WHERE date BETWEEN first_day AND first_day + days - 1 AND loaded_at::DATE <= run_date
    GROUP BY ALL
), denominators AS (
    SELECT first_day, days, sum(transactions) AS denominator
    FROM (SELECT DISTINCT first_day, days FROM periods)
    JOIN panel_counts ON optimized_date BETWEEN first_day AND first_day + days - 1
    GROUP BY ALL
), valued AS (
    SELECT *, CASE WHEN denominator > 0 THEN index_amount::DOUBLE * days / denominator END AS index_value
    FROM seen LEFT JOIN denominators USING (first_day, days)
)
SELECT run_date, parent_merchant, merchant, c.label, c.days, c.cs_amount, p.cs_amount AS previous_cs_amount,
       c.index_amount, p.index_amount AS previous_index_amount,
       CASE WHEN p.cs_amount > 0 THEN c.cs_amount::DOUBLE / p.cs_amount - 1 END AS cs_growth,
       CASE WHEN p.index_value > 0 THEN c.index_value / p.index_value - 1 END AS index_growth
FROM valued c JOIN valued p USING (run_date, parent_merchant, merchant)
WHERE p.is_twin AND NOT c.is_twin
