SELECT * EXCLUDE (block, last_block, market) FROM current_positions
