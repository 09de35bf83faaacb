WITH curve AS (
    SELECT account, ts, count(*) AS trades,
           sum(sum(coalesce(pnl, 0) - coalesce(fees_paid, 0))) OVER (PARTITION BY account ORDER BY ts) AS point
    FROM typed_trades WHERE account IS NOT NULL GROUP BY account, ts
), peaks AS (
    SELECT *, greatest(max(point) OVER (PARTITION BY account ORDER BY ts), 0) AS peak FROM curve
)
SELECT account, sum(trades)::BIGINT AS trades, last(point ORDER BY ts) AS net_pnl, max(peak) AS peak_pnl,
       max(peak - point) AS max_drawdown,
       CASE WHEN max_drawdown > 0 THEN first(ts ORDER BY peak - point DESC, ts) END AS trough_ts
FROM peaks GROUP BY account
