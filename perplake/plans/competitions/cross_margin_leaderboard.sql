WITH competitions (competition, first_day, last_day) AS (
    VALUES (1, DATE '2022-11-09', DATE '2022-11-16'), (2, DATE '2022-11-16', DATE '2022-11-23')
), ends AS (
    SELECT competition, side,
           (SELECT first(block ORDER BY ts, block) FROM chain_blocks WHERE ts >= epoch(day)) AS at_block
    FROM (SELECT competition, unnest([-1, 1]) AS side, unnest([first_day, last_day]) AS day FROM competitions)
), counters AS (
    SELECT competition, side, account AS owner, cross_margin_volume, total_trades, liquidations
    FROM ends JOIN typed_stats ON at_block BETWEEN block AND last_block
), holdings AS (
    SELECT DISTINCT competition, side, at_block AS block, market, abstract_account AS account
    FROM ends JOIN typed_positions p ON at_block BETWEEN p.block AND last_block
    WHERE is_open AND account_type = 'cross_margin'
), proxy_records AS (
    SELECT * FROM page_records JOIN owners ON proxy = (item ->> 'abstractAccount')
), figures AS (
    FROM counters
    UNION ALL BY NAME
    SELECT competition, side, owner, margin AS equity
    FROM ends JOIN typed_margins ON at_block BETWEEN block AND last_block JOIN owners ON proxy = account
    SEMI JOIN counters USING (competition, side, owner)
    UNION ALL BY NAME
    SELECT competition, side, owner, coalesce(profit_loss, 0) + coalesce(accrued_funding, 0) AS equity
    FROM holdings JOIN typed_details USING (block, market, account) JOIN owners ON proxy = account
    UNION ALL BY NAME
    SELECT competition, side, owner, amount(item ->> 'freeMargin') AS equity
    FROM ends JOIN proxy_records ON entity = 'freeMargins' AND integer_text(item ->> 'block') = at_block
    UNION ALL BY NAME
    SELECT competition, owner, amount(item ->> 'size') AS moved
    FROM competitions JOIN proxy_records
      ON entity = 'accountTransfers' AND integer_text(item ->> 'timestamp') BETWEEN epoch(first_day) AND epoch(last_day)
), results AS (
    SELECT competition, owner AS account, sum(side * cross_margin_volume) AS volume,
           coalesce(sum(side * total_trades), 0)::BIGINT AS trades,
           coalesce(sum(side * liquidations), 0)::BIGINT AS liquidations,
           sum(coalesce(side * equity, -moved, 0)) AS pnl,
           pnl::DOUBLE / greatest(500, sum(CASE WHEN side < 0 THEN equity WHEN moved > 0 THEN moved END))::DOUBLE
               AS pnl_pct
    FROM figures WHERE owner IS NOT NULL GROUP BY competition, owner
)
SELECT competition, account,
       CASE WHEN volume > 250000 THEN 'gold' WHEN volume > 50000 THEN 'silver' ELSE 'bronze' END AS tier,
       (dense_rank() OVER (PARTITION BY competition, tier ORDER BY pnl_pct DESC))::INTEGER AS rank,
       * EXCLUDE (competition, account)
FROM results WHERE volume >= 250
