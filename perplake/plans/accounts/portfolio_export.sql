SELECT account, ts, asset, balance, futures
FROM (SELECT account, ts, sum(if(asset = 'sUSD', 0, balance)) AS futures FROM portfolio_states GROUP BY account, ts)
LEFT JOIN (FROM portfolio_states WHERE balance <> 0) USING (account, ts)
