WITH calendar AS (
    SELECT unnest(generate_series(
        least((SELECT min(utc_day(ts)) FROM typed_positions), min(utc_day(ts))), max(utc_day(ts)), INTERVAL 1 DAY
    ))::DATE AS day
    FROM typed_trades
), closes AS (
    SELECT asset, day, arg_max(price, (ts, id)) AS close
    FROM typed_trades JOIN calendar ON utc_day(ts) <= day WHERE price IS NOT NULL GROUP BY asset, day
), states AS (
    FROM typed_positions JOIN calendar ON utc_day(ts) <= day QUALIFY block = max(block) OVER (PARTITION BY id, day)
), holdings AS (
    SELECT account, day, count(*) AS positions, count(*) - count(close) AS unpriced,
           sum(abs(size::DOUBLE * close::DOUBLE)) AS exposure,
           sum(size::DOUBLE * (close - avg_entry_price)::DOUBLE) AS unrealised
    FROM states LEFT JOIN closes USING (asset, day)
    WHERE is_open AND asset IS NOT NULL AND size IS NOT NULL AND avg_entry_price IS NOT NULL
    GROUP BY account, day
), results AS (
    SELECT account, utc_day(ts) AS day, coalesce(sum(pnl), 0) - coalesce(sum(fees_paid), 0) AS result
    FROM typed_trades GROUP BY account, day
)
SELECT *, realised::DOUBLE + unrealised AS total_pnl
FROM (
    SELECT account, day, coalesce(positions, 0) AS positions, coalesce(unpriced, 0) AS unpriced,
           coalesce(exposure, 0) AS exposure, coalesce(unrealised, 0) AS unrealised,
           sum(coalesce(result, 0)) OVER (PARTITION BY account ORDER BY day) AS realised
    FROM holdings FULL JOIN results USING (account, day) WHERE account IS NOT NULL)
