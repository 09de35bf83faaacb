WITH RECURSIVE neighbours (address, neighbour) AS (
    (SELECT a.account, b.account
     FROM typed_trades a JOIN typed_trades b ON a.asset = b.asset AND a.size = -b.size
     WHERE a.account <> b.account AND a.size <> 0 AND abs(a.ts - b.ts) <= 60
     GROUP BY ALL HAVING count(*) >= 2)
    UNION SELECT unnest([proxy, owner]), unnest([owner, proxy]) FROM owners WHERE proxy <> owner
), reached (address, origin) AS (
    (SELECT address, address FROM neighbours GROUP BY address HAVING address < min(neighbour))
    UNION SELECT neighbour, origin FROM reached JOIN neighbours USING (address)
)
SELECT address, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, links
FROM (SELECT address, min(origin) AS cluster_id FROM reached GROUP BY address)
JOIN (SELECT address, count(*) AS links FROM neighbours GROUP BY address) USING (address)
