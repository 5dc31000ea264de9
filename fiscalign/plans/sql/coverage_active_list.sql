WITH unbroken AS (
    SELECT * FROM coverage_grid
    QUALIFY bool_and(is_active) OVER (PARTITION BY product, parent_merchant ORDER BY snapshot_date DESC)
)
SELECT product, parent_merchant, max(snapshot_date) AS snapshot_date, min(snapshot_date) AS active_since,
       (SELECT count(DISTINCT merchant) FROM canonical_options o
        WHERE o.parent_merchant = u.parent_merchant AND o.merchant <> 'all') AS n_brands
FROM unbroken u
GROUP BY product, parent_merchant
