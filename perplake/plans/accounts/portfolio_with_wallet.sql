WITH margin_history AS (
    SELECT account, ts, sum(if(asset = 'sUSD', 0, balance)) AS held FROM portfolio_states GROUP BY account, ts
), observations AS (
    SELECT id, lower(item ->> 'account') AS account, integer_text(item ->> 'timestamp') AS ts,
           plain_decimal(item ->> 'amount') AS held
    FROM page_records WHERE entity = 'balances' AND (item ->> '$.synth.symbol') = 'sUSD'
), wallet_history AS (
    SELECT account, ts, last(held ORDER BY id) AS held
    FROM observations WHERE account IS NOT NULL AND ts IS NOT NULL AND held IS NOT NULL GROUP BY account, ts
)
SELECT s.account, s.ts, coalesce(m.held, 0) AS futures, coalesce(w.held, 0) AS wallet, futures + wallet AS total
FROM (SELECT account, ts FROM margin_history UNION SELECT account, ts FROM wallet_history) s
ASOF LEFT JOIN margin_history m ON m.account = s.account AND m.ts <= s.ts
ASOF LEFT JOIN wallet_history w ON w.account = s.account AND w.ts <= s.ts
