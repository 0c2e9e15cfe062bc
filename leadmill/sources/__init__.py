"""Data sources and sinks: input directories, CSV files and the warehouse."""
