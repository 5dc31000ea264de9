WITH finished AS (
    SELECT parent_merchant, label AS last_label, report_end_date AS last_end_date
    FROM schedule_load
    WHERE report_end_date <= DATE '2019-03-13'
    QUALIFY row_number() OVER (PARTITION BY parent_merchant ORDER BY report_end_date DESC, label) = 1
), upcoming AS (
    SELECT parent_merchant, label AS next_label, report_end_date AS next_end_date
    FROM schedule_load
    WHERE report_end_date > DATE '2019-03-13'
    QUALIFY row_number() OVER (PARTITION BY parent_merchant ORDER BY report_end_date, label) = 1
)
SELECT parent_merchant, last_label, last_end_date,
       EXISTS (SELECT 1 FROM reported_quarters r
               WHERE r.parent_merchant = c.parent_merchant AND r.label = last_label AND r.reported_revenue IS NOT NULL)
           AS last_reported,
       next_label, next_end_date, (next_end_date - DATE '2019-03-13')::INTEGER AS days_left
FROM (SELECT DISTINCT parent_merchant FROM coverage WHERE parent_merchant IS NOT NULL) c
LEFT JOIN finished USING (parent_merchant)
LEFT JOIN upcoming USING (parent_merchant)
