WITH seconds AS (
    SELECT position_id, ts, expected, count(*) AS trades, bool_and(position_size <> expected) AS is_break
    FROM (SELECT *, sum(coalesce(size, 0)) OVER (PARTITION BY position_id ORDER BY ts) AS expected FROM typed_trades)
    WHERE position_id IS NOT NULL GROUP BY ALL
)
SELECT position_id, sum(trades)::BIGINT AS trades, count(*) FILTER (WHERE is_break) AS breaks,
       min(ts) FILTER (WHERE is_break) AS first_break_ts,
       first(expected ORDER BY ts) FILTER (WHERE is_break) AS expected_size
FROM seconds GROUP BY position_id HAVING breaks > 0
