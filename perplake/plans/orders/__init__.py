"""Order execution quality reports."""
