"""Per-trader margin, fund flow and PnL analyses."""
