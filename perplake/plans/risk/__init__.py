"""Risk analysis: liquidation prices, exposure and cascades."""
