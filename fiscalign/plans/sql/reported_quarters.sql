WITH listed AS (
    SELECT *, CASE length(quarter) WHEN 4 THEN quarter[1:2] || '20' || quarter[3:4] ELSE quarter END AS label
    FROM quarter_reported
    WHERE parent_merchant IS NOT NULL AND regexp_full_match(quarter, '[1-4]Q([0-9]{2}|[0-9]{4})')
)
SELECT parent_merchant, label, reported_on, reported_revenue,
       count(DISTINCT reported_revenue) OVER (PARTITION BY parent_merchant, label) AS n_figures
FROM listed
QUALIFY row_number() OVER (
    PARTITION BY parent_merchant, label
    ORDER BY reported_revenue IS NULL, reported_on DESC NULLS LAST, reported_revenue DESC
) = 1
