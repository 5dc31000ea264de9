SELECT *
FROM (
    SELECT DISTINCT parent_merchant, label, typed_begin_date AS begin_date, typed_end_date AS end_date, series,
           typed_days AS days, typed_report_start_date AS report_start_date,
           typed_report_end_date AS report_end_date, typed_report_days AS report_days
    FROM checked_schedule
    WHERE reason IS NULL
)
QUALIFY count(*) OVER (PARTITION BY parent_merchant, label) = 1
