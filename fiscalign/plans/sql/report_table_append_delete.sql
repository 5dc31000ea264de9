SELECT *
FROM (SELECT * FROM cs_extra_week_report UNION ALL SELECT * FROM cs_lapping_report)
WHERE (current_transaction_amount <= 0) IS NOT TRUE
