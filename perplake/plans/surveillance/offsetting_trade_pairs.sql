SELECT a.account AS account_a, b.account AS account_b, count(*) AS matches, count(DISTINCT a.asset) AS assets,
       min(least(a.ts, b.ts)) AS first_ts, max(greatest(a.ts, b.ts)) AS last_ts
FROM typed_trades a JOIN typed_trades b ON a.asset = b.asset AND a.size = -b.size
WHERE a.account < b.account AND a.size <> 0 AND abs(a.ts - b.ts) <= 60
GROUP BY ALL
