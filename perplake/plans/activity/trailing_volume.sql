SELECT *, CASE WHEN row_number() OVER (ORDER BY day) >= 7 THEN sum(volume) OVER (ORDER BY day ROWS 6 PRECEDING) END
              AS volume_trailing
FROM (SELECT utc_day(ts) AS day, coalesce(sum(notional), 0) AS volume FROM typed_trades GROUP BY day)
