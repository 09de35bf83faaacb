SELECT * EXCLUDE (block, last_block, cross_margin_volume) FROM current_stats
