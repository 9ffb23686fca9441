"""Models trained on order, catalogue and log data."""
