WITH brands AS (
    SELECT parent_merchant, label, count(*) AS n_brands, sum(cs_amount) AS brand_amount,
           first(merchant ORDER BY cs_amount DESC, merchant) AS top_brand
    FROM fiscal_period_sales
    WHERE merchant <> 'all' AND cs_amount IS NOT NULL
    GROUP BY ALL
)
SELECT parent_merchant, label, n_brands, brand_amount, cs_amount AS total_amount, cs_amount - brand_amount AS remainder,
       CASE WHEN cs_amount > 0 THEN brand_amount::DOUBLE / cs_amount END AS brand_share, top_brand
FROM brands
LEFT JOIN (SELECT * FROM fiscal_period_sales WHERE merchant = 'all') USING (parent_merchant, label)
