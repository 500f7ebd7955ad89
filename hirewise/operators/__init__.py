"""Table-level operators: store writes and lookups, data-quality checks."""
