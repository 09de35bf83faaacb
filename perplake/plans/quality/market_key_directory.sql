WITH uses AS (
    SELECT 'trade' AS kind, id, market_key AS spelling FROM trades
    UNION ALL SELECT 'order', id, market_key FROM futures_orders
    UNION ALL SELECT 'funding', id, market_key FROM funding_rates
)
SELECT market_key,
       CASE WHEN strlen(market_key) <= 32 THEN '0x' || rpad(lower(hex(market_key)), 64, '0') END AS canonical_key,
       count(DISTINCT spelling) AS spellings, count(DISTINCT id) FILTER (WHERE kind = 'trade') AS trades,
       count(DISTINCT id) FILTER (WHERE kind = 'order') AS order_count,
       count(DISTINCT id) FILTER (WHERE kind = 'funding') AS funding_updates
FROM (SELECT *, hex_text(spelling) AS market_key FROM uses)
WHERE market_key IS NOT NULL GROUP BY market_key
