WITH raw AS (
    SELECT scenario, parent_merchant, label, days, sum(transactions) AS denom_unadjusted
    FROM adjusted_windows JOIN panel_counts ON optimized_date BETWEEN period_begin_date AND period_end_date
    GROUP BY ALL
), adjusted AS (
    SELECT scenario, parent_merchant, label, sum(transactions) AS denom_adjusted
    FROM adjusted_windows JOIN panel_counts ON optimized_date BETWEEN begin_date_adjusted AND end_date_final
    GROUP BY ALL
)
SELECT * FROM raw JOIN adjusted USING (scenario, parent_merchant, label)
