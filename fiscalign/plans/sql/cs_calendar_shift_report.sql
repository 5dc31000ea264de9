SELECT * EXCLUDE (scenario) FROM cs_report_rows WHERE scenario = 'calendar_shift'
