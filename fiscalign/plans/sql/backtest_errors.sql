WITH compared AS (
    SELECT g.parent_merchant, g.label, unnest(['cs', 'index']) AS method_flag,
           unnest([cs_growth, index_growth]) AS panel_growth,
           c.reported_revenue::DOUBLE / p.reported_revenue - 1 AS reported_growth
    FROM period_growth g
    JOIN reported_quarters c ON c.parent_merchant = g.parent_merchant AND c.label = g.label
    JOIN reported_quarters p ON p.parent_merchant = g.parent_merchant AND p.label = g.previous_label
    WHERE g.merchant = 'all' AND c.reported_revenue > 0 AND p.reported_revenue > 0
      AND g.parent_merchant IN (SELECT parent_merchant FROM coverage)
)
SELECT *, panel_growth - reported_growth AS "error" FROM compared WHERE panel_growth IS NOT NULL
