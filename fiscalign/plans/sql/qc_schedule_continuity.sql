WITH reached AS (
    SELECT *, (SELECT max(e.end_date) FROM schedule_load e
               WHERE e.parent_merchant = s.parent_merchant
                 AND (e.begin_date, e.label) < (s.begin_date, s.label)) AS reach
    FROM schedule_load s
), findings (parent_merchant, label, finding, n_days) AS (
    SELECT parent_merchant, label, 'gap', begin_date - reach - 1 FROM reached WHERE begin_date > reach
    UNION ALL
    SELECT parent_merchant, label, 'overlap', least(end_date, reach) - begin_date + 1
    FROM reached WHERE begin_date <= reach
    UNION ALL
    SELECT parent_merchant, label, 'days_mismatch', days - (end_date - begin_date + 1) FROM reached
    UNION ALL
    SELECT parent_merchant, label, 'report_days_mismatch', report_days - (report_end_date - report_start_date + 1)
    FROM reached
)
SELECT * REPLACE (n_days::INTEGER AS n_days) FROM findings WHERE n_days <> 0
