"""Column expressions for time, units, distances, geometries and geometry serialization."""
