-- Every company of a product in each of that product's snapshots, active or not.
WITH usable AS (
    SELECT * FROM product_coverage
    WHERE parent_merchant IS NOT NULL AND product IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT product, parent_merchant, snapshot_date, status IS NOT NULL AS is_active,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY product) AS is_latest
FROM (SELECT DISTINCT product, parent_merchant FROM usable)
JOIN (SELECT DISTINCT product, snapshot_date FROM usable) USING (product)
LEFT JOIN (SELECT DISTINCT * FROM usable WHERE status = 'active') USING (product, parent_merchant, snapshot_date)
