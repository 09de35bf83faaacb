WITH accounts AS (
    SELECT account FROM typed_trades UNION SELECT account FROM typed_transfers
    UNION SELECT account FROM current_orders UNION SELECT account FROM current_positions
)
SELECT account,
       (SELECT count(*) FROM typed_trades WHERE account = a.account) AS trades,
       (SELECT coalesce(sum(fees_paid), 0) FROM typed_trades WHERE account = a.account) AS fees_paid,
       (SELECT max(ts) FROM typed_trades WHERE account = a.account) AS last_trade_ts,
       (SELECT coalesce(sum(size), 0) FROM typed_transfers WHERE account = a.account) AS net_transfers,
       (SELECT count(*) FROM current_orders WHERE account = a.account AND status = 'Pending') AS pending_orders,
       (SELECT count(*) FROM current_positions WHERE account = a.account AND is_open) AS open_positions
FROM accounts a WHERE account IS NOT NULL
