WITH target AS (
    SELECT * EXCLUDE (is_prelim, fiscal_quarter, fiscal_year) FROM calendar_periods
), incoming AS (
    SELECT * RENAME (begin_date AS period_begin_date, end_date AS period_end_date) FROM calendar_roll
)
SELECT *, 'insert' AS action FROM incoming ANTI JOIN target USING (parent_merchant, label)
UNION ALL
SELECT *, 'delete' FROM target ANTI JOIN incoming USING (parent_merchant, label)
UNION ALL
SELECT *, 'keep' FROM (FROM incoming INTERSECT FROM target)
UNION ALL
SELECT *, 'update' FROM (FROM incoming EXCEPT FROM target) SEMI JOIN target USING (parent_merchant, label)
