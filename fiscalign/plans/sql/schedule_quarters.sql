-- Valid schedule rows with the label of the same quarter a year earlier.
SELECT *, left(label, 2) || lpad((right(label, 4)::INTEGER - 1)::VARCHAR, 4, '0') AS prior_label
FROM schedule_load
