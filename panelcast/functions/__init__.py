"""Column expressions for row-level features, holiday rules and error metrics."""
