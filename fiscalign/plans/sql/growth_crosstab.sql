WITH corrections AS (
    SELECT parent_merchant, merchant, current_label AS label, like_week_growth, report
    FROM adjusted_growth
    WHERE method_flag = 'cs'
    QUALIFY row_number() OVER (PARTITION BY parent_merchant, merchant, current_label ORDER BY report DESC) = 1
), quarters AS (
    SELECT parent_merchant, merchant, label, report,
           CASE WHEN report IS NULL THEN cs_growth ELSE like_week_growth END AS figure
    FROM period_growth
    LEFT JOIN corrections USING (parent_merchant, merchant, label)
    WHERE label NOT LIKE 'Prelim%'
)
SELECT parent_merchant, merchant, right(label, 4)::INTEGER AS fiscal_year,
       max(figure) FILTER (label LIKE '1Q%') AS q1, max(figure) FILTER (label LIKE '2Q%') AS q2,
       max(figure) FILTER (label LIKE '3Q%') AS q3, max(figure) FILTER (label LIKE '4Q%') AS q4,
       count(report)::INTEGER AS n_adjusted
FROM quarters
GROUP BY ALL
