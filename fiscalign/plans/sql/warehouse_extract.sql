-- Each column's rows, nulls and control total: numbers as they are, texts by their bytes, dates and moments from 1970.
WITH terms AS (
    SELECT 'daily_sales' AS table_name, strlen(tab) AS tab, date - DATE '1970-01-01' AS date, cs_amount_all,
           index_blended_amount_all, market_id, epoch_us(loaded_at) AS loaded_at
    FROM daily_sales
    UNION ALL BY NAME
    SELECT 'fiscal_calendar' AS table_name, strlen(COLUMNS(['parent_merchant', 'schedule', 'label', 'series'])),
           COLUMNS('_date$') - DATE '1970-01-01', days, report_days
    FROM fiscal_calendar
    UNION ALL BY NAME
    SELECT 'report_options' AS table_name, strlen(COLUMNS(* EXCLUDE (order_id))), order_id FROM report_options
    UNION ALL BY NAME
    SELECT 'coverage' AS table_name, strlen(parent_merchant) AS parent_merchant FROM coverage
    UNION ALL BY NAME
    SELECT 'quarter_reported' AS table_name, strlen(COLUMNS(['parent_merchant', 'quarter'])),
           reported_on - DATE '1970-01-01' AS reported_on, reported_revenue
    FROM quarter_reported
    UNION ALL BY NAME
    SELECT 'daily_denom' AS table_name, optimized_date - DATE '1970-01-01' AS optimized_date, cobrand_id,
           strlen(COLUMNS(['source', 'blended_denom_filter'])), transactions
    FROM daily_denom
), sizes AS (
    SELECT table_name, count(*) AS n_rows FROM terms GROUP BY ALL
), sums AS (
    SELECT table_name, column_name, count(*) AS n_values, sum(term) AS control_total
    FROM (SELECT table_name, COLUMNS(* EXCLUDE (table_name))::DECIMAL(38, 10) FROM terms)
    UNPIVOT (term FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_rows - coalesce(n_values, 0), 0) AS n_nulls,
       coalesce(control_total, 0) AS control_total
FROM information_schema.columns
LEFT JOIN sizes USING (table_name)
LEFT JOIN sums USING (table_name, column_name)
WHERE table_name IN ('daily_sales', 'fiscal_calendar', 'report_options', 'coverage', 'quarter_reported', 'daily_denom')
