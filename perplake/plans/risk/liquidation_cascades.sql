WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY asset ORDER BY ts, id) AS gap
    FROM typed_trades WHERE order_type = 'Liquidation' AND asset IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > 3600) OVER (PARTITION BY asset ORDER BY ts, id) AS number FROM gaps
)
SELECT asset, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS liquidations, count(DISTINCT account) AS accounts,
       first(price ORDER BY ts, id) AS first_price, last(price ORDER BY ts, id) AS last_price,
       coalesce(sum(notional), 0) AS volume
FROM numbered GROUP BY asset, number
