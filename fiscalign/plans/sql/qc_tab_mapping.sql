WITH tabs AS (
    SELECT tab,
           (SELECT count(*) FROM daily_sales s WHERE s.tab = t.tab) AS n_sales_rows,
           (SELECT count(*) FROM report_options o WHERE o.tab = t.tab) AS n_option_rows,
           (SELECT sum(cs_amount_all) FROM daily_sales s WHERE s.tab = t.tab) AS cs_amount
    FROM (SELECT tab FROM daily_sales UNION SELECT tab FROM report_options) t
    WHERE tab IS NOT NULL
), shared AS (
    SELECT a.tab FROM canonical_options a JOIN canonical_options b USING (parent_merchant, merchant)
    WHERE a.tab <> b.tab
)
SELECT *,
       CASE WHEN n_option_rows = 0 THEN 'unmapped' WHEN n_sales_rows = 0 THEN 'no_sales'
            WHEN n_option_rows > 1 THEN 'multiplied'
            WHEN tab IN (SELECT tab FROM report_options WHERE parent_merchant IS NULL OR merchant IS NULL)
                THEN 'unnamed'
            WHEN tab IN (SELECT tab FROM shared) THEN 'shared'
            WHEN tab IN (SELECT tab FROM canonical_options ANTI JOIN fiscal_calendar USING (parent_merchant))
                THEN 'no_calendar'
            ELSE 'ok' END AS status
FROM tabs
