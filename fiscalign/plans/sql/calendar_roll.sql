SELECT * FROM schedule_load WHERE begin_date < DATE '2019-03-13' AND end_date <= DATE '2019-03-13'
UNION ALL
SELECT * EXCLUDE (run_date) FROM weekly_prelims WHERE run_date = DATE '2019-03-15'
