"""Atomic table writes, so readers never see a partial update."""
