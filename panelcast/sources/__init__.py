"""Readers and writers for input tables, CSV files, versioned tables, models and the run log."""
