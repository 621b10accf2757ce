"""Models trained on the data lake: citation classification, trend fitting, clustering and forecasting."""
