SELECT DISTINCT tab, date, market_id, cs_amount_all, index_blended_amount_all
FROM daily_sales
WHERE tab IS NOT NULL AND date IS NOT NULL
