SELECT account, ts, sum(events)::BIGINT AS events, sum(if(asset = 'sUSD', 0, balance)) AS futures
FROM portfolio_states GROUP BY account, ts
