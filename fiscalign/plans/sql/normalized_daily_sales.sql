SELECT parent_merchant, merchant, date, index_amount, panel_transactions,
       CASE WHEN panel_transactions > 0
            THEN index_amount::DOUBLE * 1000000 / panel_transactions END AS amount_per_million
FROM panel_base_table
