"""Typed table readers, the CSV source, sinks, snapshots and versioned tables."""
