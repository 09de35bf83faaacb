SELECT asset, market, market_key, block, ts, max_leverage, price, market_size, market_skew, market_debt,
       current_funding_rate, current_funding_velocity, taker_fee, maker_fee,
       amount(globals.min_initial_margin) AS min_initial_margin,
       amount(globals.liquidation_fee_ratio) AS liquidation_fee_ratio,
       amount(globals.liquidation_buffer_ratio) AS liquidation_buffer_ratio,
       amount(globals.min_keeper_fee) AS min_keeper_fee, amount(globals.max_keeper_fee) AS max_keeper_fee
FROM market_states
LEFT JOIN (SELECT globals FROM chain_blocks WHERE globals IS NOT NULL ORDER BY block DESC LIMIT 1) ON true
WHERE block = (SELECT max(block) FROM market_entries)
