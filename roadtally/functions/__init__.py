"""Column expressions for wall-clock time, record validation and sample-weighted averages."""
