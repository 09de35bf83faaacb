"""Market state, prices and profitability."""
