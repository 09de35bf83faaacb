WITH indices AS (
    SELECT asset, ts, last(funding ORDER BY sequence_length NULLS FIRST, id) AS funding
    FROM typed_funding WHERE funding IS NOT NULL GROUP BY asset, ts
), accruals AS (
    SELECT position_id,
           position_size::DOUBLE * (lead(funding) OVER (PARTITION BY position_id ORDER BY t.ts, id) - funding)::DOUBLE
               AS accrual
    FROM typed_trades t ASOF LEFT JOIN indices i ON i.asset = t.asset AND i.ts <= t.ts
    WHERE position_id IS NOT NULL AND t.asset IS NOT NULL
)
SELECT position_id, count(accrual) AS intervals, count(*) - 1 - count(accrual) AS skipped,
       coalesce(sum(accrual), 0) AS funding
FROM accruals GROUP BY position_id
