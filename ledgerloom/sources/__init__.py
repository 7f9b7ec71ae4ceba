"""Readers and writers for input tables, CSV directories and versioned output tables."""
