"""Sources and sinks: Parquet tables, uploaded CSV exports and CSV targeting files."""
