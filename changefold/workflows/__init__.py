"""Workflows that modify a warehouse. Each commits its writes atomically."""
