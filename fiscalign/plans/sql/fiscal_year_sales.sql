WITH years AS (
    SELECT parent_merchant, merchant, right(label, 4)::INTEGER AS fiscal_year, sum(days)::BIGINT AS days,
           sum(cs_amount) AS cs_amount, sum(cs_amount)::DOUBLE * 364 / sum(days) AS cs_amount_52_weeks
    FROM fiscal_period_sales
    WHERE label NOT LIKE 'Prelim%' AND cs_amount IS NOT NULL AND days > 0
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT c.*, c.cs_amount::DOUBLE / p.cs_amount - 1 AS growth,
       c.cs_amount_52_weeks / p.cs_amount_52_weeks - 1 AS growth_52_weeks
FROM years c
LEFT JOIN years p
    ON p.parent_merchant = c.parent_merchant AND p.merchant = c.merchant
   AND p.fiscal_year = c.fiscal_year - 1 AND p.cs_amount > 0
