-- Every sales row of a series in each period that contains it.
SELECT * FROM series_sales JOIN linked_periods USING (parent_merchant)
WHERE date BETWEEN period_begin_date AND period_end_date
