"""Data sources and sinks: input tables, web APIs and the Parquet lake."""
