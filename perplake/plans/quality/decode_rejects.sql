WITH encoded AS (
    SELECT 'trades' AS table_name, id, asset, market_key, tracking_code, price, margin, fees_paid, pnl, size,
           position_size
    FROM trades
    UNION ALL BY NAME SELECT 'transfers' AS table_name, id, asset, size FROM transfers
    UNION ALL BY NAME
    SELECT 'futures_orders' AS table_name, id, market_key, size, target_price, margin_delta FROM futures_orders
    UNION ALL BY NAME
    SELECT 'funding_rates' AS table_name, id, asset, market_key, funding, funding_rate FROM funding_rates
    UNION ALL BY NAME
    SELECT 'position_versions' AS table_name, id, asset, initial_margin, size, entry_price, avg_entry_price, last_price,
           exit_price, pnl, pnl_with_fees_paid, fees_paid, net_funding, margin, net_transfers, total_deposits,
           total_volume
    FROM position_versions
    UNION ALL BY NAME
    SELECT 'stat_versions' AS table_name, id, total_volume, cross_margin_volume, fees_paid, pnl, pnl_with_fees_paid
    FROM stat_versions
)
SELECT table_name, id, column_name, raw_value,
       if(column_name IN ('asset', 'market_key', 'tracking_code'), 'hex', 'amount') AS kind, count(*) AS occurrences
FROM (UNPIVOT encoded ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE raw_value)
WHERE if(kind = 'hex', hex_text(raw_value) IS NULL, amount(raw_value) IS NULL)
GROUP BY ALL
