WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY parent_merchant ORDER BY period_end_date DESC, label DESC) AS place
    FROM calendar_periods
    WHERE NOT is_prelim AND parent_merchant IN (SELECT parent_merchant FROM coverage)
)
SELECT later.parent_merchant, later.label
FROM ranked later
JOIN ranked earlier ON earlier.parent_merchant = later.parent_merchant AND earlier.place = later.place + 4
WHERE earlier.place <= 9 AND later.report_days = earlier.report_days + 7
