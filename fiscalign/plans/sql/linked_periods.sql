-- Valid periods with the label of the same period a year earlier.
SELECT *, left(label, -4) || lpad((fiscal_year - 1)::VARCHAR, 4, '0') AS prior_label
FROM calendar_periods
