"""Spatial aggregations and joins, built on grid keys rather than a spatial index."""
