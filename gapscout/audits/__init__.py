"""Data quality reports on records that are dropped, overwritten or masked by cleaning, profiling and joins."""
