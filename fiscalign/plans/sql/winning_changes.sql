SELECT * FROM sales_corrections
WHERE tab IS NOT NULL AND date IS NOT NULL AND op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY tab, date, market_id ORDER BY issued_at DESC, change_id DESC) = 1
