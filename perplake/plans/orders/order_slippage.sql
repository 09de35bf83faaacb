SELECT o.id, keeper, t.id AS trade_id, target_price, price,
       (price - target_price)::DOUBLE / nullif(target_price, 0)::DOUBLE * if(o.size < 0, -1, 1) AS slippage
FROM current_orders o
LEFT JOIN typed_trades t
       ON t.abstract_account = o.abstract_account AND t.market_key = o.market_key AND t.size = o.size
      AND abs(t.ts - o.ts) <= 60
WHERE status = 'Filled'
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY abs(t.ts - o.ts), t.id) = 1
