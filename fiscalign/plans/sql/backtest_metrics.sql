SELECT parent_merchant, method_flag, count(*) AS n_quarters, avg("error") AS bias, avg(abs("error")) AS mean_abs_error,
       sqrt(avg("error" * "error")) AS rms_error,
       CASE WHEN count(*) >= 3 AND count(DISTINCT panel_growth) > 1 AND count(DISTINCT reported_growth) > 1
            THEN corr(panel_growth, reported_growth) END AS correlation,
       count(*) FILTER ((panel_growth > 0) = (reported_growth > 0)) / count(*) AS hit_rate
FROM backtest_errors
GROUP BY ALL
