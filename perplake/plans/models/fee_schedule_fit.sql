WITH fits AS (
    SELECT asset, order_type, count(*) AS trades,
           count(*) >= 10 AND max(notional) > min(notional) * (1 + 1e-15) AS can_fit,
           count(DISTINCT fees_paid) > 1 AS fees_vary, regr_slope(fees_paid, notional) AS slope,
           regr_intercept(fees_paid, notional) AS flat, corr(fees_paid, notional) ** 2 AS explained
    FROM typed_trades
    WHERE asset IS NOT NULL AND order_type IS NOT NULL AND notional IS NOT NULL AND fees_paid IS NOT NULL
    GROUP BY asset, order_type
)
SELECT asset, order_type, trades, if(can_fit, slope, NULL) AS rate,
       if(can_fit, flat + 1000 * slope, NULL) AS fee_at_1000, if(can_fit AND fees_vary, explained, NULL) AS r_squared
FROM fits
