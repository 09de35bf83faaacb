WITH landed AS (
    SELECT DISTINCT id,
           list_count([asset, market_key, tracking_code, price, margin, fees_paid, pnl, size, position_size]) AS given
    FROM trades
)
SELECT t.* EXCLUDE (indexed_at, notional),
       (given - list_count([asset, market_key, tracking_code])
              - list_count([price, margin, fees_paid, pnl, size, position_size]))::INTEGER AS bad_values
FROM typed_trades t JOIN landed USING (id)
