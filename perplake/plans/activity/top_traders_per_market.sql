WITH payers AS (
    SELECT asset, date_trunc('month', utc_day(ts))::DATE AS month_start, account, count(*) AS trades,
           coalesce(sum(fees_paid), 0) AS fees_paid
    FROM typed_trades WHERE account IS NOT NULL AND asset IS NOT NULL GROUP BY ALL
)
SELECT asset, month_start, (row_number() OVER by_fees)::INTEGER AS place, account, trades, fees_paid,
       fees_paid::DOUBLE / nullif(sum(fees_paid) OVER market_month, 0)::DOUBLE AS fee_share,
       (sum(fees_paid) OVER by_fees)::DOUBLE / nullif(sum(fees_paid) OVER market_month, 0)::DOUBLE AS cumulative_share
FROM payers
WINDOW market_month AS (PARTITION BY asset, month_start),
       by_fees AS (PARTITION BY asset, month_start ORDER BY fees_paid DESC, account)
QUALIFY place <= 10
