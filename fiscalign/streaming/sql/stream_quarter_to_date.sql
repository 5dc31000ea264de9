WITH prelims AS (
    SELECT * FROM calendar_roll WHERE label LIKE 'Prelim%'
)
SELECT parent_merchant, merchant, c.label, c.days,
       sum(cs_amount_all) FILTER (date BETWEEN c.begin_date AND c.end_date) AS cs_amount,
       sum(cs_amount_all) FILTER (date BETWEEN t.begin_date AND t.end_date) AS previous_cs_amount,
       CASE WHEN previous_cs_amount > 0 THEN cs_amount::DOUBLE / previous_cs_amount - 1 END AS growth
FROM prelims c
JOIN prelims t USING (parent_merchant)
JOIN series_sales USING (parent_merchant)
WHERE t.label < c.label AND (date BETWEEN c.begin_date AND c.end_date OR date BETWEEN t.begin_date AND t.end_date)
GROUP BY parent_merchant, merchant, c.label, c.days
