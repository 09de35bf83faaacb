WITH candidates AS (
    SELECT 'trade' AS kind, id, ts, account, market_key, order_type, size, NULL AS status
    FROM typed_trades WHERE account_type = 'smart_margin'
    UNION ALL SELECT 'order', id, ts, account, market_key, order_type, size, status FROM current_orders
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY ts DESC, id))::INTEGER AS place, * EXCLUDE (kind)
FROM candidates QUALIFY place <= if(kind = 'trade', 5, 15)
