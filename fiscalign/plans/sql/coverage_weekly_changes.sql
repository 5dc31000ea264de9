SELECT product, snapshot_date, parent_merchant, lag(snapshot_date) OVER history AS previous_date,
       CASE WHEN NOT is_active THEN 'dropped' WHEN sum(is_active::INTEGER) OVER history > 1 THEN 'returned'
            ELSE 'added' END AS change
FROM coverage_grid
WINDOW history AS (PARTITION BY product, parent_merchant ORDER BY snapshot_date)
QUALIFY is_active <> lag(is_active) OVER history
