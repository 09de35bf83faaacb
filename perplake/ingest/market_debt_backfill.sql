SELECT block || '-' || asset AS id, block, ts, asset, market_debt
FROM market_states
WHERE block IN (SELECT unnest(generate_series(72000000, max(block) - 100000, 100000)) FROM chain_blocks)
