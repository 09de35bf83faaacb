SELECT * FROM market_entries
