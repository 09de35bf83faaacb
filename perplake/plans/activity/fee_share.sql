SELECT *, fees_paid::DOUBLE / nullif(sum(fees_paid) OVER (), 0)::DOUBLE AS fees_paid_pct,
       (row_number() OVER (ORDER BY fees_paid DESC, asset))::INTEGER AS place
FROM (SELECT asset, coalesce(sum(fees_paid), 0) AS fees_paid FROM typed_trades WHERE asset IS NOT NULL GROUP BY asset)
