"""Pre-load source processing: profiling, cleaning, row keys, cost estimates and data quality."""
