WITH priced AS (
    FROM typed_trades WHERE asset IS NOT NULL AND price IS NOT NULL
), fills AS (
    SELECT *, unnest([300, 3600, 86400]) AS horizon FROM priced WHERE account IS NOT NULL AND size IS NOT NULL
), gains AS (
    SELECT account, horizon, if(l.ts > f.ts, notional, NULL) AS notional,
           if(l.ts > f.ts, size::DOUBLE * (l.price - f.price)::DOUBLE, NULL) AS gain
    FROM fills f
    ASOF LEFT JOIN (SELECT asset, ts, arg_max(price, id) AS price FROM priced GROUP BY asset, ts) l
        ON l.asset = f.asset AND l.ts <= f.ts + horizon
)
SELECT account, horizon, count(*) AS fills, count(gain) AS marked, count(*) FILTER (WHERE gain > 0) AS favourable,
       coalesce(sum(notional), 0) AS volume, coalesce(sum(gain), 0) AS markout,
       10000 * markout / nullif(volume, 0) AS markout_bps
FROM gains GROUP BY account, horizon
