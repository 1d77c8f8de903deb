"""Storage for landing files, layer databases, catalog tables and scratch data."""
