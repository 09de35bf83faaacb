WITH purchasers AS (
    SELECT lower(trim(item ->> 'purchaser', ' ')) FROM page_records
    WHERE entity = 'poolPurchases'
      AND lower(trim(item ->> 'poolAddress', ' ')) = '0x07af2d5b73ff8464482f5ff82d737633e73ab8cc'
), allocations AS (
    SELECT *, if(address IN (FROM purchasers), 'purchaser', 'other') AS own_segment
    FROM (SELECT entity, lower(trim(fields[1], ' ')) AS address, amount(fields[2]) AS allocated FROM list_lines)
    WHERE entity IN ('stakers', 'traders') AND address <> ''
)
SELECT segment, count(DISTINCT address) AS addresses,
       coalesce(sum(allocated) FILTER (WHERE entity = 'stakers'), 0) AS staker_tokens,
       coalesce(sum(allocated) FILTER (WHERE entity = 'traders'), 0) AS trader_tokens,
       coalesce(sum(allocated), 0) AS tokens
FROM unnest(['purchaser', 'other', 'all']) AS segments (segment)
LEFT JOIN allocations ON segment IN (own_segment, 'all')
GROUP BY segment
