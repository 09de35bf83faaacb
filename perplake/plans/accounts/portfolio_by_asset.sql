SELECT account, ts, sum(if(asset = 'sAURQ', balance, 0)) AS saurq, sum(if(asset = 'sBRYX', balance, 0)) AS sbryx,
       sum(if(asset = 'CYNEV', balance, 0)) AS cynev, sum(if(asset = 'DOVAQ', balance, 0)) AS dovaq,
       sum(if(asset IN ('sAURQ', 'sBRYX', 'CYNEV', 'DOVAQ'), 0, balance)) AS other_assets
FROM portfolio_states GROUP BY account, ts
