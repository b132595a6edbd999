"""Road network operators for ways, connectivity and traversal."""
