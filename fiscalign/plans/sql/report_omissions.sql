-- The year pairs that a report's own rules admit but that it does not hold, and what each year lacks.
WITH windows AS (
    SELECT DISTINCT scenario, parent_merchant, merchant, label, w.days, prior_label, method_flag,
           CASE WHEN s.label IS NULL THEN 'sales' WHEN d.label IS NULL AND method_flag = 'index' THEN 'denominators'
           END AS lacks
    FROM adjusted_windows w
    JOIN linked_periods USING (parent_merchant, label)
    JOIN canonical_options USING (parent_merchant)
    LEFT JOIN window_sales s USING (scenario, parent_merchant, merchant, label)
    LEFT JOIN window_denominators d USING (scenario, parent_merchant, label),
    (VALUES ('cs'), ('index')) methods (method_flag)
    WHERE tab IS NOT NULL AND merchant IS NOT NULL
), pairs AS (
    SELECT scenario AS report, method_flag, parent_merchant, merchant, p.label AS previous_label,
           c.label AS current_label, p.lacks AS previous_lacks, c.lacks AS current_lacks, p.days
    FROM windows c JOIN windows p USING (scenario, method_flag, parent_merchant, merchant)
    WHERE p.label = c.prior_label
), lapping AS (
    SELECT * FROM pairs WHERE report = 'lapping' AND days = 98
), shift AS (
    SELECT * FROM pairs WHERE report = 'calendar_shift' AND days <> 98
    UNION ALL
    SELECT l.* REPLACE ('calendar_shift' AS report) FROM lapping l
    SEMI JOIN extra_week_detect d ON d.parent_merchant = l.parent_merchant AND d.label = l.previous_label
), expected AS (
    SELECT * FROM pairs WHERE report = 'extra_week'
    UNION ALL SELECT * FROM lapping
    UNION ALL SELECT * FROM shift WHERE current_label <> 'Prelim1Q2019'
        OR NOT (parent_merchant = 'quillobar_grill' OR parent_merchant IN (SELECT parent_merchant FROM lapping))
    UNION ALL SELECT y.* FROM pairs y
    SEMI JOIN reported_quarters r
        ON r.parent_merchant = y.parent_merchant AND r.label[1] = y.current_label[-6]
       AND right(r.label, 4)::INTEGER = right(y.current_label, 4)::INTEGER + (y.report = 'ratio')::INTEGER
    WHERE report IN ('ratio', 'prelim')
)
SELECT * EXCLUDE (days) FROM expected
ANTI JOIN (SELECT scenario AS report, * FROM report_rows)
    USING (report, method_flag, parent_merchant, merchant, current_label)
