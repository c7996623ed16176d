"""Data sources and sinks: text files, Parquet folders, databases and the journal."""
