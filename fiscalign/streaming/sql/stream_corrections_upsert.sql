SELECT tab, date, market_id, change_id, op,
       CASE op WHEN 'upsert' THEN cs_amount_all END AS cs_amount_all,
       CASE op WHEN 'upsert' THEN index_blended_amount_all END AS index_blended_amount_all
FROM winning_changes
