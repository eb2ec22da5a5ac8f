"""DataFrame transformations for the order feed."""
