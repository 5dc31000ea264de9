WITH checked AS (
    SELECT *, regexp_full_match(label, '(Prelim)?[1-4]Q[0-9]{4}') AND series IS NOT NULL
              AND report_start_date IS NOT NULL AND report_end_date IS NOT NULL AS is_well_formed
    FROM fiscal_calendar
)
SELECT * EXCLUDE (is_well_formed), 'malformed' AS reason FROM checked WHERE is_well_formed IS NOT TRUE
UNION ALL
SELECT * EXCLUDE (is_well_formed), 'conflict'
FROM checked ANTI JOIN calendar_periods USING (parent_merchant, label)
WHERE is_well_formed
