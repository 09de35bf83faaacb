-- What the SQL statements of the jobs build on: the raw feeds decoded and without copies, and each trader's balances.
WITH typed_trades AS (
    SELECT *, abs(size::DOUBLE * price::DOUBLE) AS notional
    FROM (
        SELECT DISTINCT * REPLACE (
            hex_text(asset) AS asset, hex_text(market_key) AS market_key, hex_text(tracking_code) AS tracking_code,
            amount(price) AS price, amount(margin) AS margin, amount(fees_paid) AS fees_paid, amount(pnl) AS pnl,
            amount(size) AS size, amount(position_size) AS position_size)
        FROM trades)
), typed_transfers AS (
    SELECT DISTINCT * REPLACE (hex_text(asset) AS asset, amount(size) AS size) FROM transfers
), order_revisions AS (
    SELECT DISTINCT * REPLACE (
        hex_text(market_key) AS market_key, amount(size) AS size, amount(target_price) AS target_price,
        amount(margin_delta) AS margin_delta), o.market_key AS raw_market_key
    FROM futures_orders o
), current_orders AS (
    SELECT * FROM order_revisions QUALIFY indexed_at = max(indexed_at) OVER (PARTITION BY id)
), typed_funding AS (
    SELECT DISTINCT * REPLACE (
        hex_text(asset) AS asset, hex_text(market_key) AS market_key, amount(funding) AS funding,
        amount(funding_rate) AS funding_rate)
    FROM funding_rates
), typed_positions AS (
    SELECT *, lead(block, 1, 9223372036854775807) OVER (PARTITION BY id ORDER BY block) - 1 AS last_block
    FROM (
        SELECT DISTINCT * REPLACE (
            hex_text(asset) AS asset, amount(initial_margin) AS initial_margin, amount(size) AS size,
            amount(entry_price) AS entry_price, amount(avg_entry_price) AS avg_entry_price,
            amount(last_price) AS last_price, amount(exit_price) AS exit_price, amount(pnl) AS pnl,
            amount(pnl_with_fees_paid) AS pnl_with_fees_paid, amount(fees_paid) AS fees_paid,
            amount(net_funding) AS net_funding, amount(margin) AS margin, amount(net_transfers) AS net_transfers,
            amount(total_deposits) AS total_deposits, amount(total_volume) AS total_volume)
        FROM position_versions)
), current_positions AS (
    SELECT * FROM typed_positions QUALIFY block = max(block) OVER (PARTITION BY id)
), typed_stats AS (
    SELECT *, lead(block, 1, 9223372036854775807) OVER (PARTITION BY id ORDER BY block) - 1 AS last_block
    FROM (
        SELECT DISTINCT * REPLACE (
            amount(total_volume) AS total_volume, amount(cross_margin_volume) AS cross_margin_volume,
            amount(fees_paid) AS fees_paid, amount(pnl) AS pnl, amount(pnl_with_fees_paid) AS pnl_with_fees_paid)
        FROM stat_versions)
), current_stats AS (
    SELECT * FROM typed_stats QUALIFY block = max(block) OVER (PARTITION BY id)
), typed_margins AS (
    SELECT *, lead(block, 1, 9223372036854775807) OVER (PARTITION BY id ORDER BY block) - 1 AS last_block
    FROM (
        SELECT DISTINCT id, block, ts, account, market, coalesce(amount(margin), 0) AS margin,
               coalesce(amount(deposits), 0) AS deposits, coalesce(amount(withdrawals), 0) AS withdrawals
        FROM margin_versions)
), owners AS (
    SELECT DISTINCT id AS proxy, owner FROM account_owners WHERE owner IS NOT NULL
), typed_details AS (
    SELECT DISTINCT block, market, account, hex_text(market_key) AS market_key, amount(pos.size) AS size,
           amount(pos.margin) AS margin, amount(pos.last_price) AS last_price, amount(profit_loss) AS profit_loss,
           amount(accrued_funding) AS accrued_funding, amount(remaining_margin) AS remaining_margin,
           amount(liquidation_price) AS liquidation_price
    FROM position_details
), typed_buckets AS (
    SELECT DISTINCT * REPLACE (
        hex_text(asset) AS asset, coalesce(trades, 0) AS trades, coalesce(traders, 0) AS traders,
        coalesce(amount(volume), 0) AS volume, coalesce(amount(fees_protocol), 0) AS fees_protocol,
        coalesce(amount(fees_frontend), 0) AS fees_frontend,
        coalesce(micro_amount(long_notional), 0) AS long_notional,
        coalesce(micro_amount(short_notional), 0) AS short_notional)
    FROM aggregate_stats
), market_entries AS (
    SELECT block, entry::INTEGER - 1 AS entry, ts, m.market AS market, hex_text(m.asset) AS asset,
           hex_text(m.market_key) AS market_key, amount(m.max_leverage) AS max_leverage, amount(m.price) AS price,
           amount(m.market_size) AS market_size, amount(m.market_skew) AS market_skew,
           amount(m.market_debt) AS market_debt, amount(m.current_funding_rate) AS current_funding_rate,
           amount(m.current_funding_velocity) AS current_funding_velocity,
           amount(m.fee_rates.taker_fee) AS taker_fee, amount(m.fee_rates.maker_fee) AS maker_fee,
           amount(m.fee_rates.taker_fee_delayed_order) AS taker_fee_delayed_order,
           amount(m.fee_rates.maker_fee_delayed_order) AS maker_fee_delayed_order,
           amount(m.fee_rates.taker_fee_offchain_delayed_order) AS taker_fee_offchain_delayed_order,
           amount(m.fee_rates.maker_fee_offchain_delayed_order) AS maker_fee_offchain_delayed_order,
           amount(m.fee_rates.override_commit_fee) AS override_commit_fee
    FROM (SELECT block, ts, unnest(markets) AS m, generate_subscripts(markets, 1) AS entry FROM chain_blocks)
), market_states AS (
    SELECT * FROM market_entries WHERE asset IS NOT NULL QUALIFY entry = max(entry) OVER (PARTITION BY block, asset)
), latest_settings AS (
    SELECT hex_text(s.market_key) AS market_key, amount(s.min_keeper_fee)::DOUBLE AS min_fee,
           amount(s.max_keeper_fee)::DOUBLE AS max_fee, amount(s.liquidation_buffer_ratio)::DOUBLE AS buffer_ratio,
           amount(s.liquidation_fee_ratio)::DOUBLE AS fee_ratio, nullif(amount(s.skew_scale), 0)::DOUBLE AS skew_scale,
           amount(s.liquidation_premium_multiplier)::DOUBLE AS premium_multiplier
    FROM (
        SELECT unnest(settings) AS s, generate_subscripts(settings, 1) AS entry
        FROM chain_blocks WHERE block = (SELECT max(block) FROM chain_blocks WHERE settings IS NOT NULL))
    QUALIFY entry = max(entry) OVER (PARTITION BY market_key)
), json_pages AS (
    SELECT page_id, entity, CASE WHEN json_type(listing) = 'ARRAY' THEN listing::JSON[] END AS items
    FROM (
        SELECT page_id, entity, json_extract(if(json_valid(body), body, NULL), '$."' || entity || '"') AS listing
        FROM feed_pages WHERE entity NOT IN ('stakers', 'traders', 'questList'))
), page_elements AS (
    SELECT *, item ->> 'id' AS id
    FROM (SELECT page_id, entity, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM json_pages)
), page_records AS (
    SELECT * FROM page_elements WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY page_id DESC, place DESC) = 1
), list_lines AS (
    SELECT entity, line, string_split(text, ',') AS fields
    FROM (
        SELECT entity, unnest(lines) AS text, generate_subscripts(lines, 1) AS line
        FROM (SELECT entity, regexp_split_to_array(body, '\r?\n') AS lines FROM feed_pages))
    WHERE trim(text) <> ''
), margin_events AS (
    SELECT *, count(*) FILTER (WHERE kind = 'trade') OVER (PARTITION BY account, asset ORDER BY ts, kind, id) AS resets
    FROM (
        SELECT 'trade' AS kind, id, lower(account) AS account, asset, ts, margin AS moved FROM typed_trades
        UNION ALL SELECT 'transfer', id, lower(account), asset, ts, size FROM typed_transfers)
    WHERE account IS NOT NULL AND asset IS NOT NULL AND moved IS NOT NULL
), asset_balances AS (
    SELECT account, asset, ts, count(*) AS events, last(balance ORDER BY kind, id) AS balance
    FROM (
        SELECT *, sum(moved) OVER (PARTITION BY account, asset, resets ORDER BY ts, kind, id) AS balance
        FROM margin_events)
    GROUP BY account, asset, ts
), portfolio_states AS (
    SELECT c.account, c.asset, c.ts, balance, if(b.ts = c.ts, b.events, 0) AS events
    FROM (
        FROM (SELECT DISTINCT account, ts FROM margin_events)
        JOIN (SELECT DISTINCT account, asset FROM margin_events) USING (account)) c
    ASOF JOIN asset_balances b ON b.account = c.account AND b.asset = c.asset AND b.ts <= c.ts
)
