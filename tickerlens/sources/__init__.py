"""Sources and sinks: Parquet tables, quote CSV files and report documents."""
