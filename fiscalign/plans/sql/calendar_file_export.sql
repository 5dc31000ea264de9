SELECT 1::BIGINT AS line_no,
       'parent_merchant|label|begin_date|end_date|series|days|report_start_date|report_end_date|report_days' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY parent_merchant, report_end_date, end_date, label DESC),
       array_to_string([
           CASE WHEN regexp_matches(field, '[|"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
           FOR field IN [
               parent_merchant, label, strftime(begin_date, '%-m/%-d/%Y'), strftime(end_date, '%-m/%-d/%Y'), series,
               days::VARCHAR, strftime(report_start_date, '%-m/%-d/%Y'), strftime(report_end_date, '%-m/%-d/%Y'),
               report_days::VARCHAR
           ]
       ], '|')
FROM calendar_roll
