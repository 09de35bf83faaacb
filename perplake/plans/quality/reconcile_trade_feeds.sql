WITH retired AS (
    SELECT id, integer_text(item ->> 'timestamp') AS ts, amount(item ->> 'feesPaid') AS fees_paid
    FROM page_records WHERE entity = 'oldTrades'
)
SELECT coalesce(n.id, o.id) AS id, if(n.id IS NULL, o.ts, n.ts) AS ts,
       CASE WHEN n.id IS NULL THEN 'only_old' WHEN o.id IS NULL THEN 'only_new'
            WHEN o.fees_paid IS NOT DISTINCT FROM n.fees_paid THEN 'same' ELSE 'changed' END AS status,
       o.fees_paid AS old_fees, n.fees_paid AS new_fees, n.fees_paid - o.fees_paid AS fee_diff
FROM retired o FULL JOIN typed_trades n ON n.id = o.id
