WITH sums AS (
    SELECT parent_merchant, label, prior_label, weeks::INTEGER AS weeks, sum(cs_amount_all)::DOUBLE AS whole,
           (sum(cs_amount_all) FILTER (date - period_begin_date < weeks * 7))::DOUBLE AS early
    FROM (SELECT *, unnest(range(2, 13)) AS weeks FROM period_sales_rows WHERE merchant = 'all' AND NOT is_prelim)
    GROUP BY ALL
), gaps AS (
    SELECT weeks, abs(c.early / p.early - c.whole / p.whole) AS gap
    FROM sums c
    JOIN sums p USING (parent_merchant, weeks)
    WHERE p.label = c.prior_label AND c.early > 0 AND p.early > 0 AND c.whole > 0 AND p.whole > 0
)
SELECT weeks, count(*) AS n_pairs, avg(gap) AS mean_gap, median(gap) AS median_gap FROM gaps GROUP BY ALL
