"""Machine learning models trained on the change feed and evaluated on held-out data."""
