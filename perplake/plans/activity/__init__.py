"""Trading activity metrics by market, trader and front end."""
