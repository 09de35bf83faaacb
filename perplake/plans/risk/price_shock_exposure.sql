WITH prices AS (
    SELECT market_key, price, unnest([-20, -10, -5, 5, 10, 20]) AS shock_pct
    FROM (
        SELECT * FROM market_entries WHERE block = (SELECT max(block) FROM market_entries)
        QUALIFY entry = max(entry) OVER (PARTITION BY market_key))
    WHERE price IS NOT NULL
), shocked AS (
    SELECT *, sign(size) * sign(price * (100 + shock_pct) - liquidation_price * 100) <= 0 AS hit
    FROM typed_details JOIN prices USING (market_key)
    WHERE block = (SELECT max(block) FROM position_details) AND size <> 0 AND liquidation_price IS NOT NULL
)
SELECT market_key, shock_pct, price::DOUBLE * (1 + shock_pct / 100) AS shocked_price, count(*) AS positions,
       count(*) FILTER (WHERE hit) AS positions_hit, coalesce(sum(abs(size)) FILTER (WHERE hit), 0) AS size_hit,
       coalesce(sum(remaining_margin) FILTER (WHERE hit), 0) AS margin_hit
FROM shocked GROUP BY ALL
