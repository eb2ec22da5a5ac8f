"""Data quality checks. Each check returns its failing rows and passes when there are none."""
