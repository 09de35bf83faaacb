WITH samples AS (
    SELECT * FROM market_states
    WHERE block IN (SELECT unnest(generate_series(max(block) - 900000, max(block), 100000)) FROM chain_blocks)
), cells AS (
    SELECT block, ts, unnest((SELECT list(DISTINCT asset) FROM samples)) AS asset
    FROM (SELECT DISTINCT block, ts FROM samples)
)
SELECT block, ts, asset, market_debt FROM cells LEFT JOIN samples USING (block, ts, asset)
