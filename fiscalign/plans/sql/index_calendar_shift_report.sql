SELECT * EXCLUDE (scenario) FROM report_rows WHERE method_flag = 'index' AND scenario = 'calendar_shift'
