SELECT 'prelim_final' AS report, * FROM index_prelim_final_report
UNION ALL BY NAME SELECT 'extra_week' AS report, * FROM index_extra_week_report
UNION ALL BY NAME SELECT 'calendar_shift' AS report, * FROM index_calendar_shift_report
UNION ALL BY NAME SELECT 'ratio' AS report, * FROM index_ratio_report
UNION ALL BY NAME SELECT 'prelim' AS report, * FROM index_prelim_report
UNION ALL BY NAME SELECT 'lapping' AS report, * FROM index_lapping_report
UNION ALL BY NAME SELECT 'prelim_final' AS report, * FROM cs_prelim_final_report
UNION ALL BY NAME SELECT 'extra_week' AS report, * FROM cs_extra_week_report
UNION ALL BY NAME SELECT 'calendar_shift' AS report, * FROM cs_calendar_shift_report
UNION ALL BY NAME SELECT 'ratio' AS report, * FROM cs_ratio_report
UNION ALL BY NAME SELECT 'prelim' AS report, * FROM cs_prelim_report
UNION ALL BY NAME SELECT 'lapping' AS report, * FROM cs_lapping_report
