-- The columns that all twelve reports share, with the report that each row is from.
CREATE OR REPLACE TEMPORARY VIEW delivered_rows AS
WITH cs AS (
    SELECT 'cs_extra_week_report' AS report_name, * FROM cs_extra_week_report
    UNION ALL SELECT 'cs_calendar_shift_report', * FROM cs_calendar_shift_report
    UNION ALL SELECT 'cs_ratio_report', * FROM cs_ratio_report
    UNION ALL SELECT 'cs_prelim_report', * FROM cs_prelim_report
    UNION ALL SELECT 'cs_lapping_report', * FROM cs_lapping_report
    UNION ALL SELECT 'cs_prelim_final_report', * EXCEPT (transaction_amount_ratio) FROM cs_prelim_final_report
), indexed AS (
    SELECT 'index_extra_week_report' AS report_name, * FROM index_extra_week_report
    UNION ALL SELECT 'index_calendar_shift_report', * FROM index_calendar_shift_report
    UNION ALL SELECT 'index_ratio_report', * FROM index_ratio_report
    UNION ALL SELECT 'index_prelim_report', * FROM index_prelim_report
    UNION ALL SELECT 'index_lapping_report', * FROM index_lapping_report
    UNION ALL SELECT 'index_prelim_final_report', * EXCEPT (transaction_amount_ratio, denom_ratio, day_ratio)
              FROM index_prelim_final_report
)
SELECT * FROM cs
UNION ALL
SELECT * EXCEPT (previous_denom_unadjusted, previous_denom_adjusted, current_denom_unadjusted, current_denom_adjusted,
                 previous_days, current_days)
FROM indexed;
