-- The year pairs that each report keeps, for both methods.
WITH lapping AS (
    SELECT * FROM year_pairs WHERE scenario = 'lapping' AND days = 98
), shift AS (
    SELECT * FROM year_pairs WHERE scenario = 'calendar_shift' AND days <> 98
    UNION ALL
    SELECT l.* REPLACE ('calendar_shift' AS scenario)
    FROM lapping l
    SEMI JOIN extra_week_detect d ON d.parent_merchant = l.parent_merchant AND d.label = l.previous_label
)
SELECT * FROM year_pairs WHERE scenario = 'extra_week'
UNION ALL
SELECT * FROM lapping
UNION ALL
SELECT * FROM shift s
WHERE current_label <> 'Prelim1Q2019' OR NOT (
    parent_merchant = 'quillobar_grill'
    OR EXISTS (SELECT 1 FROM lapping l WHERE l.parent_merchant = s.parent_merchant AND l.method_flag = s.method_flag)
)
UNION ALL
SELECT y.* FROM year_pairs y
SEMI JOIN reported_quarters r
    ON r.parent_merchant = y.parent_merchant AND r.label[1] = y.current_label[1]
   AND right(r.label, 4)::INTEGER = right(y.current_label, 4)::INTEGER + 1
WHERE scenario = 'ratio'
UNION ALL
SELECT y.* FROM year_pairs y
SEMI JOIN reported_quarters r ON r.parent_merchant = y.parent_merchant AND r.label = right(y.current_label, 6)
WHERE scenario = 'prelim'
