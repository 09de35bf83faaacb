WITH stored AS (
    SELECT 'trades' AS table_name, ts, [price, margin, fees_paid, pnl, size, position_size] AS amounts,
           [asset, market_key, tracking_code] AS hexes
    FROM (SELECT DISTINCT * FROM trades)
    UNION ALL SELECT 'transfers', ts, [size], [asset] FROM (SELECT DISTINCT * FROM transfers)
    UNION ALL SELECT 'funding_rates', ts, [funding, funding_rate], [asset, market_key]
    FROM (SELECT DISTINCT * FROM funding_rates)
    UNION ALL SELECT 'futures_orders', ts, [size, target_price, margin_delta], []
    FROM (SELECT DISTINCT ON (id) * FROM futures_orders ORDER BY id, indexed_at DESC)
    UNION ALL SELECT 'positions', ts,
           [initial_margin, size, entry_price, avg_entry_price, last_price, exit_price, pnl, pnl_with_fees_paid,
            fees_paid, net_funding, margin, net_transfers, total_deposits, total_volume], [asset]
    FROM (SELECT DISTINCT ON (id) * FROM position_versions ORDER BY id, block DESC)
    UNION ALL SELECT 'stats', NULL, [total_volume, cross_margin_volume, fees_paid, pnl, pnl_with_fees_paid], []
    FROM (SELECT DISTINCT ON (id) * FROM stat_versions ORDER BY id, block DESC)
), feeds (table_name, rows_read) AS (
    SELECT 'trades', count(*) FROM trades
    UNION ALL SELECT 'transfers', count(*) FROM transfers
    UNION ALL SELECT 'funding_rates', count(*) FROM funding_rates
    UNION ALL SELECT 'futures_orders', count(*) FROM futures_orders
    UNION ALL SELECT 'positions', count(*) FROM position_versions
    UNION ALL SELECT 'stats', count(*) FROM stat_versions
)
SELECT table_name, rows_read, count(amounts) AS rows_stored, max(ts) AS last_ts,
       coalesce(sum(len([1 FOR v IN amounts IF v IS NOT NULL AND amount(v) IS NULL])
                  + len([1 FOR v IN hexes IF v IS NOT NULL AND hex_text(v) IS NULL])), 0)::BIGINT AS bad_values
FROM feeds LEFT JOIN stored USING (table_name)
GROUP BY table_name, rows_read
