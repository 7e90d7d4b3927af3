"""Reading raw extracts: declared-schema Parquet and CSV readers and folder loading."""
