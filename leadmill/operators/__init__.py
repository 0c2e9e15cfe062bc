"""Table-level transformations: DataFrame-to-DataFrame functions that are independent of storage paths."""
