WITH priced AS (
    SELECT asset, ts, id, price::DOUBLE AS price, floor(ts / 86400)::BIGINT AS day
    FROM typed_trades WHERE asset IS NOT NULL AND price > 0
), days AS (
    SELECT unnest(generate_series(min(day), max(day))) AS day, min(day) AS first_day FROM priced
), closes AS (
    SELECT asset, d.day, last(price ORDER BY ts, id) AS close FROM days d JOIN priced p ON p.day <= d.day GROUP BY ALL
), moves AS (
    SELECT asset, day, close / lag(close) OVER (PARTITION BY asset ORDER BY day) - 1 AS move FROM closes
), held AS (
    SELECT account, asset, size::DOUBLE * close AS exposure
    FROM current_positions JOIN (SELECT asset, arg_max(close, day) AS close FROM closes GROUP BY asset) USING (asset)
    WHERE is_open AND account IS NOT NULL AND size IS NOT NULL
), books AS (
    FROM held UNION ALL SELECT NULL, asset, -exposure FROM held UNION ALL SELECT NULL, NULL, NULL
), worst AS (
    SELECT account, coalesce(sum(-exposure * move), 0) AS loss
    FROM books JOIN days ON day > first_day LEFT JOIN moves USING (asset, day)
    GROUP BY account, day
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY account) / 20)
)
SELECT account, count(asset) AS positions, coalesce(sum(abs(exposure)), 0) AS gross_exposure,
       (SELECT min(loss) FROM worst w WHERE w.account IS NOT DISTINCT FROM b.account) AS value_at_risk,
       (SELECT avg(loss) FROM worst w WHERE w.account IS NOT DISTINCT FROM b.account) AS expected_shortfall
FROM books b GROUP BY account
