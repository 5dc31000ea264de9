SELECT tab, date, market_id, cs_amount_all, index_blended_amount_all, change_id FROM winning_changes WHERE op = 'upsert'
UNION ALL
SELECT tab, date, market_id, cs_amount_all, index_blended_amount_all, NULL
FROM daily_sales
ANTI JOIN winning_changes USING (tab, date, market_id)
WHERE tab IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tab, date, market_id
    ORDER BY loaded_at DESC, cs_amount_all DESC NULLS LAST, index_blended_amount_all DESC NULLS LAST
) = 1
