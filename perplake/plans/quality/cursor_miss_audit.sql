WITH event_rows AS (
    SELECT 'trades' AS table_name, ts, floor(epoch(indexed_at))::BIGINT AS indexed_ts FROM typed_trades
    UNION ALL SELECT 'transfers', ts, floor(epoch(indexed_at))::BIGINT FROM typed_transfers
    UNION ALL SELECT 'funding_rates', ts, floor(epoch(indexed_at))::BIGINT FROM typed_funding
), with_cursor AS (
    SELECT *, max(ts) OVER (PARTITION BY table_name ORDER BY day
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS cursor_ts
    FROM (SELECT *, utc_day(indexed_ts) AS day FROM event_rows)
)
SELECT table_name, day, cursor_ts, count(*) AS rows_indexed, count(*) FILTER (WHERE ts < cursor_ts) AS rows_missed,
       max(indexed_ts - ts) AS max_lag_seconds
FROM with_cursor GROUP BY ALL
