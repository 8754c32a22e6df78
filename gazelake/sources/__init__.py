"""Readers and writers for stored tables, raw CSV files and versioned output directories."""
