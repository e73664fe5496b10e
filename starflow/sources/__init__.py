"""Sources and sinks: JSON and Parquet inputs, typed staging loads, written tables."""
