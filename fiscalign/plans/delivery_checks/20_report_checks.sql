-- One row per report, even an empty one: its size, and the rows that a client could not use or should not get.
DROP TABLE IF EXISTS report_checks;

CREATE TABLE report_checks USING parquet AS
WITH listed AS (
    SELECT DISTINCT parent_merchant FROM delivery_list WHERE status = 'active' AND snapshot_date = session.cutoff
), names AS (
    SELECT concat(method, '_', kind, '_report') AS report_name
    FROM explode(array('cs', 'index')) AS methods (method)
    LATERAL VIEW explode(array('extra_week', 'calendar_shift', 'ratio', 'prelim', 'lapping', 'prelim_final')) AS kind
), counted AS (
    SELECT report_name,
           count(*) AS n_rows,
           count(DISTINCT r.parent_merchant, merchant, current_label) AS n_pairs,
           count_if(order_id IS NULL OR format_name IS NULL) AS n_unnamed,
           count_if((previous_transaction_amount > 0 AND previous_transaction_amount_adjusted > 0
                     AND current_transaction_amount > 0 AND current_transaction_amount_adjusted > 0) IS NOT TRUE
           ) AS n_unusable,
           count_if(l.parent_merchant IS NULL) AS n_unlisted,
           sum(current_transaction_amount) AS current_amount
    FROM delivered_rows r LEFT JOIN listed l ON l.parent_merchant = r.parent_merchant
    GROUP BY report_name
)
SELECT report_name, zeroifnull(n_rows) AS n_rows, zeroifnull(n_pairs) AS n_pairs, zeroifnull(n_unnamed) AS n_unnamed,
       zeroifnull(n_unusable) AS n_unusable, zeroifnull(n_unlisted) AS n_unlisted, current_amount
FROM names LEFT JOIN counted USING (report_name);
