SELECT parent_merchant, method_flag, count(*) AS n_quarters, regr_slope(reported_growth, panel_growth) AS slope,
       regr_intercept(reported_growth, panel_growth) AS intercept,
       CASE WHEN count(DISTINCT reported_growth) > 1 THEN regr_r2(reported_growth, panel_growth) END AS r_squared
FROM backtest_errors
GROUP BY ALL
HAVING count(*) >= 4 AND count(DISTINCT panel_growth) > 1
