"""Sources and sinks: Parquet tables, CSV export files, the transactions topic."""
