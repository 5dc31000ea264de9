-- The quarter that each company's prelim is cut from, for the Fridays of 2018 and for 2019-03-15.
WITH runs AS (
    SELECT DATE '2018-01-05' + 7 * week::INTEGER AS run_date FROM range(52) weeks(week)
    UNION ALL
    SELECT DATE '2019-03-15'
), candidates AS (
    SELECT r.run_date, r.run_date - 2 AS cutoff, s.*, s.begin_date <= r.run_date - 2 AS is_open
    FROM runs r
    JOIN schedule_quarters s ON s.end_date > r.run_date - 2
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY run_date, parent_merchant
    ORDER BY is_open DESC, CASE WHEN is_open THEN report_end_date ELSE begin_date END, label
) = 1
