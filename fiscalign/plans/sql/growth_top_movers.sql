WITH quarters AS (
    SELECT *, right(label, 4)::INTEGER * 4 + left(right(label, 6), 1)::INTEGER AS ordinal
    FROM period_growth
    WHERE merchant = 'all' AND label NOT LIKE 'Prelim%' AND cs_growth IS NOT NULL
), moves AS (
    SELECT parent_merchant, c.label, c.cs_growth, c.cs_growth - p.cs_growth AS acceleration
    FROM quarters c
    JOIN quarters p USING (parent_merchant)
    WHERE p.ordinal = c.ordinal - 1
      AND c.ordinal = (SELECT max(ordinal) FROM quarters q WHERE q.parent_merchant = c.parent_merchant)
)
SELECT CASE WHEN acceleration > 0 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY sign(acceleration) ORDER BY abs(acceleration) DESC, parent_merchant))::INTEGER
           AS "position", *
FROM moves
WHERE acceleration <> 0
QUALIFY "position" <= 20
