SELECT * FROM weekly_prelims WHERE year(run_date) = 2018
