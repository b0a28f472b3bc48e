"""Column expressions for geometry operations, edge-based measurements and text matching keys."""
