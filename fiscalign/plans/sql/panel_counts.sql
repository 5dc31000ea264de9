SELECT * FROM daily_denom
WHERE source IS NULL AND blended_denom_filter IS NULL AND cobrand_id IN (4101, 4102) AND optimized_date IS NOT NULL
