SELECT * FROM cs_extra_week_report
