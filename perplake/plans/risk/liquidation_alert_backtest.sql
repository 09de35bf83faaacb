WITH marks AS (
    SELECT d.*, b.ts AS marked_ts, t.ts AS next_ts, coalesce(t.order_type = 'Liquidation', false) AS liquidated
    FROM typed_details d JOIN chain_blocks b USING (block)
    LEFT JOIN typed_trades t ON t.market_key = d.market_key AND t.abstract_account = d.account AND t.ts > b.ts
    WHERE d.market_key IS NOT NULL AND d.size != 0 AND d.liquidation_price > 0
    QUALIFY row_number() OVER (PARTITION BY d.block, d.market, d.account ORDER BY t.ts, t.id) = 1
)
SELECT m.block, m.market, m.account, marked_ts, next_ts, liquidated,
       min(t.ts) FILTER (WHERE if(m.size > 0, 20 * price <= 21 * liquidation_price,
                                              20 * price >= 19 * liquidation_price)) AS alert_ts,
       min(t.ts) FILTER (WHERE if(m.size > 0, price <= liquidation_price, price >= liquidation_price)) AS breach_ts,
       if(liquidated, next_ts - alert_ts, NULL) AS lead_seconds
FROM marks m
LEFT JOIN typed_trades t
    ON t.market_key = m.market_key AND t.ts > marked_ts AND t.ts <= coalesce(next_ts, 9223372036854775807)
GROUP BY m.block, m.market, m.account, marked_ts, next_ts, liquidated
