WITH candidates AS (
    SELECT *, size::DOUBLE AS held, liquidation_price::DOUBLE AS estimate,
           liquidation_price::DOUBLE * (1 + unnest(generate_series(-500, 500)) / 10000) AS p
    FROM typed_details LEFT JOIN latest_settings USING (market_key) WHERE size <> 0
), judged AS (
    SELECT *, min_fee + max_fee + fee_ratio IS NOT NULL
              AND margin::DOUBLE + accrued_funding::DOUBLE + (p - last_price::DOUBLE) * held
                  - held * held / skew_scale * p * premium_multiplier
                  - least(greatest(p * abs(held) * fee_ratio, min_fee), max_fee) - p * abs(held) * buffer_ratio < 0
              AS qualifies
    FROM candidates
)
SELECT block, market, account, size, estimate,
       if(size > 0, max(p) FILTER (WHERE qualifies), min(p) FILTER (WHERE qualifies)) AS exact_price,
       count(*) FILTER (WHERE qualifies) BETWEEN 1 AND 1000 AS bracketed
FROM judged GROUP BY block, market, account, size, estimate
